"""Raw file source backed by a directory tree of JSON files with a configurable layout."""

import logging
import posixpath
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartlake.arguments import is_run_date
from chartlake.functions.paths import BATCH_FOLDER, CATEGORY_FOLDER, REGION_LIST_PATH
from chartlake.operators.sizes import repartition_for_parsing
from chartlake.scratch import materialize_with_metric
from chartlake.sources.documents import BATCH_KINDS, validate_kind
from chartlake.sources.parts import map_in_tasks
from chartlake.sources.raw import FILES_WITH_KIND_SCHEMA, RawFiles, filter_by_kind
from chartlake.sources.storage import Location
from chartlake.tables import create_empty_df

log = logging.getLogger(__name__)

_BYTES_PER_TASK = 64 << 20
_BYTES_PER_BATCH = 4 << 20
# Estimated cost of opening a file, in bytes, so that small files are also spread across tasks.
_FILE_OPEN_COST_BYTES = 4 << 10

_LISTING_SCHEMA = pa.schema(
    {"name": pa.string(), "size": pa.int64(), "landed_at": pa.timestamp("us", "UTC")}
)


@dataclass(frozen=True)
class RawNames:
    """File and folder names used in a raw directory tree.

        <lookup_folder>/<region_list>
        <lookup_folder>/<category_folder>/<region>.json
        <batch_folder>/<run date>/<region>/<videos>_<page>.json
        <batch_folder>/<run date>/<region>/<comments>_<sequence number>.json

    Paths are normalized to the default layout on read, so custom names do not affect results.
    The numeric suffix of a video or comment file is optional; a file without one sorts first.
    """

    batch_folder: str = BATCH_FOLDER
    lookup_folder: str = "util"
    category_folder: str = "categories"
    region_list: str = "regions.json"
    videos: str = "videos"
    comments: str = "comments"

    def __post_init__(self):
        for name in astuple(self):
            # Spark ignores names that start with a dot or an underscore.
            if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
                raise ValueError(f"{name!r} is not a plain file or folder name")

    def kind_of(self, path: Column) -> Column:
        """Return the file kind for a path relative to the root, or null if no pattern matches."""
        rules = self._forms().items()
        return F.coalesce(
            *(F.when(path.rlike(pattern), kind) for kind, (pattern, _) in rules)
        )

    def standard_path(self, path: Column) -> Column:
        """Normalize the path of a recognized file to the default layout."""
        candidates = (
            F.when(path.rlike(pattern), F.regexp_replace(path, pattern, replacement))
            for pattern, replacement in self._forms().values()
        )
        return F.coalesce(*candidates)

    def _forms(self) -> dict[str, tuple[str, str]]:
        """Map each file kind to its path regex and the replacement that normalizes the path."""
        batches, lookups, categories, regions, *stems = map(re.escape, astuple(self))
        return {
            "regions": (f"^{lookups}/{regions}$", REGION_LIST_PATH),
            "categories": (
                rf"^{lookups}/{categories}/([^/]+\.json)$",
                f"{CATEGORY_FOLDER}/$1",
            ),
            **{
                kind: (
                    rf"^{batches}/(\d{{4}}-\d\d-\d\d/[^/]+)/{stem}((?:_\d+)?\.json)$",
                    f"{BATCH_FOLDER}/$1/{kind}$2",
                )
                for kind, stem in zip(BATCH_KINDS, stems)
            },
        }


class RawFolder(RawFiles):
    """A directory tree of JSON files on a file system supported by both Spark and Arrow."""

    def __init__(self, location: Location, layout: RawNames = RawNames()):
        self.location = location
        self.names = layout

    def files(self, kind: str, run_dates: Collection[str] | None = None) -> DataFrame:
        kind, layout = validate_kind(kind), self.names
        if kind == "regions":
            return filter_by_kind(
                self._scan([f"{layout.lookup_folder}/{layout.region_list}"]), kind
            )
        if kind == "categories":
            return filter_by_kind(
                self._scan([f"{layout.lookup_folder}/{layout.category_folder}"]), kind
            )
        return filter_by_kind(self.batch_files(run_dates), kind)

    def batch_files(self, run_dates: Collection[str] | None = None) -> DataFrame:
        """Return the batch files, raising FileNotFoundError if a requested run date has none."""
        dates = self.run_dates() if run_dates is None else run_dates
        folders = [f"{self.names.batch_folder}/{date}" for date in dates]
        for folder in folders:
            if not (self.location / folder).has_files():
                raise FileNotFoundError(
                    f"there is no file under {(self.location / folder).uri}"
                )
        return self._scan(folders).where(F.col("kind").isin(*BATCH_KINDS))

    def run_dates(self) -> list[str]:
        runs = self.location / self.names.batch_folder
        return [
            date
            for date in runs.names()
            if is_run_date(date) and (runs / date).has_files()
        ]

    def unmatched_files(self, run_dates: Collection[str] | None = None) -> DataFrame:
        """Return the `name` and `size` of files that do not match the layout and are never loaded.

        If `run_dates` is given, only those runs and the lookup folder are checked.
        """
        batch_folder = self.names.batch_folder
        if run_dates is None:
            other_roots = [
                name for name in self.location.names() if name != batch_folder
            ]
            run_dates = (self.location / batch_folder).names()
        else:
            other_roots = [self.names.lookup_folder]
        listing_df = self._list(
            [*other_roots, *(f"{batch_folder}/{date}" for date in run_dates)]
        )
        return listing_df.where(self.names.kind_of(F.col("name")).isNull()).select(
            "name", "size"
        )

    def report_unmatched(self, run_dates: Collection[str] | None = None) -> None:
        if not self.location.exists():
            return
        count, example = (
            self.unmatched_files(run_dates).selectExpr("count(*)", "min(name)").first()
        )
        if count:
            log.warning(
                "%d files match no name and are not read, such as %s", count, example
            )

    def store(self, files_df: DataFrame) -> None:
        """Write each row's `body` to its `path` as a UTF-8 file, on the executors."""
        self.location.make_folder()
        df = repartition_for_parsing(files_df).select(
            "path", F.col("body").cast("binary")
        )
        written_df = df.mapInArrow(
            partial(_write_files, self.location.real_uri()), "path string"
        )
        written_df.write.format("noop").mode("append").save()

    def _scan(self, roots: list[str]) -> DataFrame:
        """Read the recognized files currently at or under `roots`, one row per file.

        Executors list the files into a table and read from that listing, because Spark's built-in
        readers collect an entry per file on the driver. Files excluded by a filter on `kind` are
        never opened.
        """
        spark = self.location.spark
        roots = [root for root in roots if (self.location / root).exists()]
        if not roots:
            return create_empty_df(spark, FILES_WITH_KIND_SCHEMA)
        classified_df = self._list(roots).withColumn(
            "kind", self.names.kind_of(F.col("name"))
        )
        listing_df, cost_bytes = materialize_with_metric(
            classified_df.dropna(subset=["kind"]),
            F.sum(F.col("size") + _FILE_OPEN_COST_BYTES),
        )
        num_tasks = max(
            spark.sparkContext.defaultParallelism, (cost_bytes or 0) // _BYTES_PER_TASK
        )
        read_udf = F.arrow_udf(_make_file_reader(self.location.real_uri()), "binary")
        return listing_df.repartition(num_tasks, "name").select(
            self.names.standard_path(F.col("name")).alias("path"),
            F.timestamp_millis(F.unix_millis("landed_at")).alias("landed_at"),
            read_udf("name").cast("string").alias("body"),
            "kind",
        )

    def _list(self, roots: list[str]) -> DataFrame:
        """List non-hidden files at or under `roots`, distributing subfolders across tasks."""
        spark = self.location.spark
        tree_uri = self.location.real_uri()
        schema = from_arrow_schema(_LISTING_SCHEMA)
        entries_df = map_in_tasks(
            spark, list(zip(roots)), partial(_list_root, tree_uri), schema
        )
        repartitioned_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "name"
        )
        return repartitioned_df.mapInArrow(partial(_list_files, tree_uri), schema)


def _build_listing_batch(base_path: str, entries: list[FileInfo]) -> pa.RecordBatch:
    """Build a record batch of the entries visible to Spark. Folders have a null size."""
    visible = [entry for entry in entries if not entry.base_name.startswith(("_", "."))]
    paths = [posixpath.relpath(entry.path, base_path) for entry in visible]
    sizes = [entry.size if entry.is_file else None for entry in visible]
    return pa.record_batch(
        [paths, sizes, [entry.mtime for entry in visible]], schema=_LISTING_SCHEMA
    )


def _list_root(tree_uri: str, root: str) -> Iterator[pa.RecordBatch]:
    file_system, base_path = FileSystem.from_uri(tree_uri)
    entry = file_system.get_file_info(f"{base_path}/{root}")
    entries = (
        [entry]
        if entry.is_file
        else file_system.get_file_info(FileSelector(entry.path))
    )
    yield _build_listing_batch(base_path, entries)


def _list_files(
    tree_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = FileSystem.from_uri(tree_uri)

    def walk(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield entries.filter(entries["size"].is_valid())
        for folder in entries["name"].filter(entries["size"].is_null()).to_pylist():
            children = file_system.get_file_info(FileSelector(f"{base_path}/{folder}"))
            yield from walk(_build_listing_batch(base_path, children))

    for batch in batches:
        yield from walk(batch.cast(_LISTING_SCHEMA))


def _make_file_reader(
    tree_uri: str,
) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Return a function that reads files by path and yields their bytes in batches of a few MB."""

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, base_path = FileSystem.from_uri(tree_uri)
        for paths in batches:
            bodies, buffered_bytes = [], 0
            for path in paths.to_pylist():
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.array(bodies, pa.binary())
                    bodies, buffered_bytes = [], 0
                with file_system.open_input_file(f"{base_path}/{path}") as file:
                    bodies.append(file.read())
                buffered_bytes += len(bodies[-1])
            yield pa.array(bodies, pa.binary())

    return read


def _write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a hidden path, then rename it, so failed tasks expose no partial files."""
    file_system, root = FileSystem.from_uri(root_uri)
    for batch in batches:
        for path, body in zip(batch["path"].to_pylist(), batch["body"]):
            if posixpath.isabs(path) or ".." in path.split("/"):
                raise ValueError(f"the path {path!r} leads out of the raw folder")
            folder, name = posixpath.split(f"{root}/{path}")
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            file_system.create_dir(folder)
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(body.as_buffer())
            file_system.move(temp_path, f"{folder}/{name}")
        yield batch.select(["path"])
