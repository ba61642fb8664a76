"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place can lose a table if the job fails. Instead, Spark writes each change
to a new folder, and a small numbered manifest then lists the folders that make up the table:

    <table>/data/write=<id>/ingestion_date_utc=<date>/part-*.parquet
    <table>/versions/<number>.json

Data files are immutable, so later commits do not affect an existing DataFrame and a retried task
reads the same rows. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake.arguments import check_write_mode
from chartlake.concurrency import wait_for_previous_commit
from chartlake.sources.commits import added_files, rows_of_files
from chartlake.sources.storage import Location, OwnedFolders
from chartlake.tables import create_empty_df

# Cap the commits per micro-batch to limit reprocessing if a stream fails while catching up.
_COMMITS_PER_BATCH = 16

_WRITTEN = OwnedFolders()


class MissingTableError(FileNotFoundError):
    """A required table does not exist."""


class TableExistsError(FileExistsError):
    """The table already exists and the write mode is `error`."""


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This write had no effect, so the job can be retried."""


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned Parquet table at `location`.

    The first `partition_by` column, if any, holds a date or month string. Rows in each file are
    sorted by `sort_by`, so filters on those columns can skip most of the file.
    """

    location: Location
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version` (default: latest). Version 0 precedes table creation."""
        latest = self._listed(self._latest_version())
        if version is None or version == latest.version:
            return latest
        if 0 < version < latest.oldest_readable:
            raise MissingTableError(
                f"version {version} of {self.location.uri} has been forgotten"
            )
        return self._listed(version)

    def _listed(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot(self, 0, StructType(), ())
        manifest = json.loads(self.version_file(version).read_text())
        schema = StructType.fromJson(manifest["schema"])
        oldest = manifest.get("oldest_readable", 0)
        return Snapshot(self, version, schema, manifest["folders"], oldest)

    def exists(self) -> bool:
        return self._latest_version() > 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally limited to the given partitions."""
        return self.snapshot().read(partitions)

    def stream(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Stream the table's current rows, followed by the rows added by each later commit.

        The stream is driven by the manifests, so it never reads uncommitted data. A rewritten
        partition is emitted again. Tasks use Arrow to read only the requested `columns`.
        """
        spark = self.location.spark
        schema = self.read([]).select(*columns or "*").schema
        list_files = partial(added_files, self.location.real_uri())
        read_files = partial(
            rows_of_files, self.location.real_uri(), to_arrow_schema(schema)
        )
        return (
            spark.readStream.option("maxFilesPerTrigger", _COMMITS_PER_BATCH)
            .text((self.location / "versions").pattern, wholetext=True)
            .select(
                F.substring_index("_metadata.file_name", ".", 1)
                .cast("int")
                .alias("version")
            )
            .mapInArrow(list_files, "file string")
            .repartition(spark.sparkContext.defaultParallelism, "file")
            .mapInArrow(read_files, schema)
        )

    def write(self, df: DataFrame, mode: str) -> int:
        """Write `df` using a Spark save mode and return the number of rows written."""
        mode = check_write_mode(mode)
        current = self.snapshot()
        if current.exists and mode == "error":
            raise TableExistsError(f"the table at {self.location.uri} exists")
        if current.exists and mode == "ignore":
            return 0
        return current.append(df) if mode == "append" else current.overwrite(df)

    def superseded_folders(self) -> list[str]:
        """List data folders unreferenced by the latest version, for a retention policy to expire.

        These come from older versions or failed writes. The result can also include the folders
        of a write that is still in progress.
        """
        referenced = set(self.snapshot().folders)
        data_dir = self.location / "data"
        all_folders = []
        for folder in data_dir.names():
            partitions = [
                f"{folder}/{name}"
                for name in (data_dir / folder).names()
                if "=" in name
            ]
            all_folders += partitions or [folder]
        return sorted((data_dir / name).uri for name in set(all_folders) - referenced)

    def forget_history(self) -> list[str]:
        """Expire all earlier versions and return the folders that still contain their data.

        Only superseded folders written by this process are deleted. The library never deletes
        the rest; the deployment's operator must clean them up.
        """
        latest = self.snapshot()
        if latest.oldest_readable < latest.version:
            with self.location.temporary_child("staging") as staging:
                without_history = replace(latest, oldest_readable=latest.version + 1)
                without_history._publish(latest.schema, latest.folders, staging)
        data_dir = self.location / "data"
        _WRITTEN.remove_below(
            data_dir, keeping=[data_dir / name for name in latest.folders]
        )
        return self.superseded_folders()

    def version_file(self, version: int) -> Location:
        return self.location / "versions" / f"{version:010d}.json"

    def _latest_version(self) -> int:
        names = (self.location / "versions").names()
        return int(names[-1].removesuffix(".json")) if names else 0


@dataclass(frozen=True)
class Snapshot:
    """A single table version. Writes based on it succeed only while it is the latest version."""

    table: SnapshotTable
    version: int
    schema: StructType
    folders: Sequence[str]
    oldest_readable: int = 0

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def partitions(self) -> list[str]:
        """The values (dates or months) of the non-empty partitions, oldest first."""
        return sorted({_parse_partition_value(folder) for folder in self.folders})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows or only the given partitions, pruning the rest before file listing."""
        return self._read(
            self.folders if partitions is None else self._folders_of(partitions)
        )

    def append(self, df: DataFrame) -> int:
        """Append `df`. Empty input adds no files and no new version to an existing table."""
        return self._commit(df, kept=self.folders)

    def overwrite(self, df: DataFrame) -> int:
        """Replace all rows with `df`, which may itself be derived from this snapshot."""
        return self._commit(df, kept=())

    def replace_partitions(self, partitions: Collection[str], df: DataFrame) -> int:
        """Overwrite the given partitions with `df`, dropping any that receive no rows."""
        replaced = set(self._folders_of(partitions))
        return self._commit(
            df, kept=[name for name in self.folders if name not in replaced]
        )

    def _folders_of(self, partitions: Collection[str]) -> list[str]:
        return [
            name for name in self.folders if _parse_partition_value(name) in partitions
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        location = self.table.location
        if not self.exists:
            raise MissingTableError(f"there is no table at {location.uri}")
        if not folders:
            return create_empty_df(location.spark, self.schema)
        data_dir = location / "data"
        reader = location.spark.read.schema(self.schema).option(
            "basePath", data_dir.uri
        )
        df = reader.parquet(*((data_dir / name).pattern for name in folders))
        return df.selectExpr(*self.schema.names)

    def _commit(self, df: DataFrame, kept: Sequence[str]) -> int:
        schema = self.schema if kept else df.schema
        if dict(df.dtypes) != {f.name: f.dataType.simpleString() for f in schema}:
            raise ValueError(
                f"{df.schema.simpleString()} does not fit {schema.simpleString()}"
            )
        location = self.table.location
        with location.temporary_child("staging") as staging:
            staged_dir = staging / "rows"
            row_count = self._write_files(df, staged_dir)
            wait_for_previous_commit()
            folders = list(kept)
            if row_count:
                write_dir = f"write=w{uuid.uuid4().hex}"
                partition_dirs = [f"{write_dir}/{name}" for name in staged_dir.names()]
                folders += partition_dirs if self.table.partition_by else [write_dir]
                staged_dir.move_to(location / "data" / write_dir)
                _WRITTEN.add(
                    location / "data" / name
                    for name in (write_dir, *folders[len(kept) :])
                )
            if (
                folders != list(self.folders)
                or schema.simpleString() != self.schema.simpleString()
            ):
                self._publish(schema, folders, staging)
        return row_count

    def _write_files(self, df: DataFrame, folder: Location) -> int:
        partition_by = self.table.partition_by
        sort_by = self.table.sort_by
        if partition_by:
            # Even out file sizes by coalescing small partitions and splitting skewed ones.
            df = df.hint("rebalance", *partition_by)
        observation = Observation()
        df = df.observe(observation, F.count("*").alias("rows"))
        if sort_by:
            df = df.sortWithinPartitions(*partition_by, *sort_by)
        df.write.partitionBy(*partition_by).parquet(folder.uri)
        return observation.get["rows"]

    def _publish(
        self, schema: StructType, folders: Sequence[str], staging: Location
    ) -> None:
        staged_file = staging / "version.json"
        manifest = {"schema": schema.jsonValue(), "folders": folders}
        staged_file.write_text(
            json.dumps({**manifest, "oldest_readable": self.oldest_readable})
        )
        try:
            staged_file.move_to(self.table.version_file(self.version + 1))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.table.location.uri} changed meanwhile"
            ) from error


def find_tables(root: Location) -> Iterator[SnapshotTable]:
    """Recursively yield all tables at or under `root`."""
    if SnapshotTable(root).exists():
        yield SnapshotTable(root)
    else:
        for name in root.names():
            yield from find_tables(root / name)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
