"""Access the raw, lake and warehouse tables in a data directory by name.

The directory is either a dump, with one Parquet file or folder `<name>.parquet` per table, or the
root of a live installation.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from chartlake.arguments import check_choice
from chartlake.concurrency import map_concurrently, run_concurrently
from chartlake.operators.calendar import filter_by_dates
from chartlake.sources.lake import Lake
from chartlake.sources.raw import FileTables
from chartlake.sources.snapshots import SnapshotTable
from chartlake.sources.storage import Location
from chartlake.sources.stores import Stores
from chartlake.sources.warehouse import Warehouse
from chartlake.tables import LAKE_TABLES, RAW_FILES, WAREHOUSE_TABLES

FILE_TABLES = {
    "regions": "region_files",
    "categories": "category_files",
    "videos": "video_files",
    "comments": "comment_files",
}
_KIND_BY_TABLE = {table: kind for kind, table in FILE_TABLES.items()}

# Cap the micro-batch size so that a failure while processing a backlog needs little reprocessing.
_BYTES_PER_BATCH = 256 << 30

TABLES = {
    **dict.fromkeys(FILE_TABLES.values(), RAW_FILES),
    **{f"lake_{name}": spec for name, spec in LAKE_TABLES.items()},
    **{f"dw_{name}": spec for name, spec in WAREHOUSE_TABLES.items()},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    name = check_choice("table", name, TABLES)
    folder = Location(spark, data_dir)
    if is_installation_root(folder):
        stores = Stores.under(folder)
        if name in _KIND_BY_TABLE:
            return stores.raw.files(_KIND_BY_TABLE[name])
        return TABLES[name].conform(_get_installation_table(stores, name).read())
    return spark.read.schema(TABLES[name].schema).parquet(
        (folder / f"{name}.parquet").pattern
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each named table with `read_table`."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly added Parquet files."""
    name = check_choice("table", name, TABLES)
    folder = Location(spark, data_dir)
    if is_installation_root(folder):
        stores = Stores.under(folder)
        if name in _KIND_BY_TABLE:
            return stores.raw.stream(_KIND_BY_TABLE[name])
        return _get_installation_table(stores, name).stream(TABLES[name].columns)
    reader = spark.readStream.schema(TABLES[name].schema)
    # Use a glob so the path can match either a single file or a directory.
    pattern = f"{folder.pattern}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH).parquet(pattern)


def is_installation_root(folder: Location) -> bool:
    """Return whether `folder` is an installation root rather than a dump."""
    return (folder / "lake").exists()


def _get_installation_table(stores: Stores, name: str) -> SnapshotTable:
    layer, _, table = name.partition("_")
    return (stores.lake if layer == "lake" else stores.warehouse).table(table)


def raw_files(spark: SparkSession, data_dir: str, *kinds: str) -> FileTables:
    """Return the raw files of the given kinds (all kinds by default) from `data_dir`."""
    return FileTables(
        {
            kind: read_table(spark, data_dir, FILE_TABLES[kind])
            for kind in kinds or FILE_TABLES
        }
    )


class LayerReader:
    """Read-only access to a data directory's `lake` or `dw` tables by unprefixed name."""

    def __init__(self, spark: SparkSession, data_dir: str, layer: str):
        self._spark = spark
        self._data_dir = data_dir
        self._layer = check_choice("layer", layer, ("lake", "dw"))

    def exists(self, name: str) -> bool:
        folder = Location(self._spark, self._data_dir)
        table = f"{self._layer}_{name}"
        if is_installation_root(folder):
            return _get_installation_table(Stores.under(folder), table).exists()
        return (folder / f"{table}.parquet").exists()

    def read(self, name: str, dates: Collection[str] | None = None) -> DataFrame:
        return filter_by_dates(
            read_table(self._spark, self._data_dir, f"{self._layer}_{name}"), dates
        )

    def restore(self, target: Lake | Warehouse, *names: str) -> None:
        """Copy the named tables (default: all existing) to `target`; fail if one exists there."""
        layer_tables = LAKE_TABLES if self._layer == "lake" else WAREHOUSE_TABLES
        map_concurrently(
            self._spark,
            lambda name: target.write(name, self.read(name), "error"),
            names or filter(self.exists, layer_tables),
        )


def restore_stores(spark: SparkSession, data_dir: str, stores: Stores) -> None:
    """Initialize an installation's lake and warehouse by copying the tables in `data_dir`."""
    run_concurrently(
        spark,
        lambda: LayerReader(spark, data_dir, "lake").restore(stores.lake),
        lambda: LayerReader(spark, data_dir, "dw").restore(stores.warehouse),
    )
