"""Sources that expose raw (bronze layer) files as rows of `path`, `landed_at` and `body`."""

import operator
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chartlake.functions.paths import BATCH_FOLDER, run_date_folder
from chartlake.operators.calendar import collect_run_dates
from chartlake.operators.sets import union_all
from chartlake.sources.documents import BATCH_COLUMNS, BATCH_KINDS, validate_kind
from chartlake.sources.snapshots import SnapshotTable
from chartlake.sources.storage import Location
from chartlake.tables import RAW_FILES, create_empty_df

FILES_WITH_KIND_SCHEMA = StructType(
    [*RAW_FILES.schema, StructField("kind", StringType())]
)


class RawFiles(ABC):
    """A source of the four kinds of raw file: regions, categories, videos and comments."""

    @abstractmethod
    def files(self, kind: str, run_dates: Collection[str] | None = None) -> DataFrame:
        """Return the files of a kind. Video and comment files can be filtered by `run_dates`."""

    def batch_files(self, run_dates: Collection[str] | None = None) -> DataFrame:
        """Return the union of video and comment files, labeled by a `kind` column."""
        return union_all(
            [
                self.files(kind, run_dates).withColumn("kind", F.lit(kind))
                for kind in BATCH_KINDS
            ]
        )

    def run_dates(self) -> list[str]:
        """Return the run dates that have a video or comment file, oldest first."""
        return collect_run_dates(self.batch_files(), run_date_folder(F.col("path")))

    def report_unmatched(self, run_dates: Collection[str] | None = None) -> None:
        """Log a warning if the source contains files that match none of the four kinds."""

    def required_files(self, kind: str) -> DataFrame:
        """Return the files of a kind, raising `FileNotFoundError` if there are none."""
        files_df = self.files(kind)
        if files_df.isEmpty():
            raise FileNotFoundError(f"there is no raw file of {kind}")
        return files_df


class FileTables(RawFiles):
    """Raw files backed by one DataFrame per kind, such as fetched API responses."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = tables

    def files(self, kind: str, run_dates: Collection[str] | None = None) -> DataFrame:
        files_df = self._tables[validate_kind(kind)]
        if run_dates is None:
            return files_df
        # Path prefix predicates are pushed down to the scan, which skips other runs' row groups.
        predicates = (
            F.col("path").startswith(f"{BATCH_FOLDER}/{date}/") for date in run_dates
        )
        return files_df.filter(reduce(operator.or_, predicates, F.lit(False)))


class RawStore(RawFiles):
    """Landed files, compacted into Parquet and partitioned by run date and region.

    Bodies are preserved byte for byte. Compaction avoids storing one small file per response, and
    lets each landed batch be committed atomically.
    """

    def __init__(self, location: Location):
        self.spark = location.spark
        self.regions = SnapshotTable(location / "regions")
        self.categories = SnapshotTable(location / "categories")
        self.batches = SnapshotTable(
            location / "batches", BATCH_COLUMNS, sort_by=["kind"]
        )

    def files(self, kind: str, run_dates: Collection[str] | None = None) -> DataFrame:
        kind = validate_kind(kind)
        if kind in BATCH_KINDS:
            return filter_by_kind(self.batch_files(run_dates), kind)
        table = self.regions if kind == "regions" else self.categories
        return (
            table.read()
            if table.exists()
            else create_empty_df(self.spark, RAW_FILES.schema)
        )

    def batch_files(self, run_dates: Collection[str] | None = None) -> DataFrame:
        if not self.batches.exists():
            return create_empty_df(self.spark, FILES_WITH_KIND_SCHEMA)
        return self.batches.read(run_dates).select(*FILES_WITH_KIND_SCHEMA.names)

    def run_dates(self) -> list[str]:
        return self.batches.snapshot().partitions

    def stream(self, kind: str) -> DataFrame:
        """Stream video or comment files as they land."""
        return filter_by_kind(self.batches.stream(), kind)


def filter_by_kind(files_df: DataFrame, kind: str) -> DataFrame:
    """Filter the output of `batch_files` to either video or comment files."""
    return files_df.filter(F.col("kind") == validate_kind(kind)).select(
        *RAW_FILES.columns
    )
