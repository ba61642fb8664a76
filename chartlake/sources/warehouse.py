"""The warehouse (gold layer): a five-table star schema with append-only loads."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.arguments import check_choice, check_identifier, check_write_mode
from chartlake.concurrency import map_concurrently
from chartlake.functions.nested import named_struct
from chartlake.operators.calendar import filter_by_dates
from chartlake.sources.snapshots import (
    MissingTableError,
    SnapshotTable,
    TableExistsError,
)
from chartlake.sources.storage import Location
from chartlake.tables import WAREHOUSE_TABLES, create_empty_df

DEFAULT_DATABASE = "charts"


class Warehouse(ABC):
    """Warehouse interface used by the jobs. Table names are `table` or `database.table`.

    If `assigns_keys` is set, the warehouse generates `category_key` and categories are written
    without it.
    """

    def __init__(self, spark: SparkSession, database: str, assigns_keys: bool = False):
        self.spark = spark
        self.database = check_identifier("database", database)
        self.assigns_keys = assigns_keys

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists. Access errors propagate instead of returning False."""

    @abstractmethod
    def read(self, name: str, dates: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given ingestion dates."""

    @abstractmethod
    def write(self, name: str, df: DataFrame, mode: str) -> int:
        """Write `df` atomically and return the number of rows written.

        `mode` is one of append, overwrite, ignore or error.
        """

    def row_count(self, name: str) -> int:
        """Return the number of rows in the table."""
        return self.read(name).count()

    def has_rows(self, name: str) -> bool:
        """Return whether the table is non-empty. Cheaper than counting its rows."""
        return not self.read(name).isEmpty()

    def check_name(self, name: str) -> str:
        """Validate that `name` is a known table in this database and return it unqualified."""
        database, _, table = name.rpartition(".")
        if database:
            check_choice("database", database, [self.database.lower()])
        return check_choice("warehouse table", table, WAREHOUSE_TABLES)

    def create(self, name: str) -> None:
        """Create an empty table if it does not exist."""
        schema = WAREHOUSE_TABLES[self.check_name(name)].schema
        self.write(name, create_empty_df(self.spark, schema), "ignore")

    def missing_tables(self) -> list[str]:
        return sorted(name for name in WAREHOUSE_TABLES if not self.exists(name))

    def require_tables(self) -> None:
        """Check that all tables exist before a load, raising one error that lists any missing."""
        missing = self.missing_tables()
        if missing:
            raise MissingTableError(
                f"the warehouse lacks these tables: {', '.join(missing)}"
            )

    def inspect(self) -> DataFrame:
        """Return one row per required table, reporting whether it exists and its row count."""
        missing = self.missing_tables()
        present = [name for name in WAREHOUSE_TABLES if name not in missing]
        counts = dict(
            zip(present, map_concurrently(self.spark, self.row_count, present))
        )
        tables = [
            named_struct(
                table_name=F.lit(name), row_count=F.lit(counts.get(name)).cast("bigint")
            )
            for name in WAREHOUSE_TABLES
        ]
        return self.spark.tvf.inline(F.array(*tables)).select(
            "table_name",
            F.col("row_count").isNotNull().alias("present"),
            (F.col("row_count") > 0).alias("has_rows"),
            "row_count",
            F.lit(",".join(missing)).alias("missing_tables"),
        )


class FolderWarehouse(Warehouse):
    """A warehouse backed by Parquet tables, for data too large for a relational database."""

    def __init__(self, location: Location, database: str = DEFAULT_DATABASE):
        super().__init__(location.spark, database)
        self.location = location

    def table(self, name: str) -> SnapshotTable:
        name = self.check_name(name)
        folder = self.location / self.database / name
        return SnapshotTable(folder, WAREHOUSE_TABLES[name].partition_by)

    def exists(self, name: str) -> bool:
        return self.table(name).exists()

    def read(self, name: str, dates: Collection[str] | None = None) -> DataFrame:
        return self.table(name).read(dates)

    def write(self, name: str, df: DataFrame, mode: str) -> int:
        spec = WAREHOUSE_TABLES[self.check_name(name)]
        return self.table(name).write(spec.conform(df), mode)


class BranchWarehouse(Warehouse):
    """A zero-copy branch of existing tables that leaves the originals unmodified.

    Each table is the union of its inherited rows and the rows written to the branch, which are
    stored at `location`. A load can be tested against tables of any size without copying them.
    """

    def __init__(self, location: Location, base_tables: Mapping[str, DataFrame]):
        super().__init__(location.spark, DEFAULT_DATABASE)
        self._own = FolderWarehouse(location)
        self._inherited = {
            self.check_name(name): df for name, df in base_tables.items()
        }

    def exists(self, name: str) -> bool:
        return self.check_name(name) in self._inherited or self._own.exists(name)

    def read(self, name: str, dates: Collection[str] | None = None) -> DataFrame:
        name = self.check_name(name)
        if name not in self._inherited:
            return self._own.read(name, dates)
        df = filter_by_dates(self._inherited[name], dates)
        return (
            df.unionByName(self._own.read(name, dates))
            if self._own.exists(name)
            else df
        )

    def write(self, name: str, df: DataFrame, mode: str) -> int:
        name = self.check_name(name)
        mode = check_write_mode(mode)
        if name in self._inherited and mode == "error":
            raise TableExistsError(f"the table {name} exists")
        if name in self._inherited and mode == "ignore":
            return 0
        row_count = self._own.write(name, df, mode)
        if mode == "overwrite":
            self._inherited.pop(name, None)
        return row_count

    def gained(self, name: str) -> DataFrame:
        """Return only the rows written to the table on this branch."""
        if self._own.exists(name):
            return self._own.read(name)
        return create_empty_df(
            self.spark, WAREHOUSE_TABLES[self.check_name(name)].schema
        )
