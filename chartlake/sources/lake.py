"""The lake (silver layer): flat tables of regions, categories, videos and comments."""

from collections.abc import Collection, Mapping
from typing import Protocol

from pyspark.sql import DataFrame

from chartlake.arguments import check_choice, check_stored_names
from chartlake.sources.snapshots import SnapshotTable
from chartlake.sources.storage import Location
from chartlake.tables import LAKE_TABLES


class TableReader(Protocol):
    """Interface for reading named tables from a lake, a warehouse or a dump of either."""

    def exists(self, name: str) -> bool: ...

    def read(self, name: str, dates: Collection[str] | None = None) -> DataFrame: ...


class Lake:
    """The four lake tables under one folder. Videos and comments are partitioned by ingestion date.

    `stored_names` overrides each table's folder name, which defaults to the table name.
    """

    def __init__(
        self, location: Location, stored_names: Mapping[str, str] | None = None
    ):
        self.location = location
        self._stored_names = check_stored_names(stored_names, LAKE_TABLES)

    def table(self, name: str) -> SnapshotTable:
        name = check_choice("lake table", name, LAKE_TABLES)
        folder = self.location / self._stored_names[name]
        return SnapshotTable(folder, LAKE_TABLES[name].partition_by)

    @property
    def first_sightings(self) -> SnapshotTable:
        """Comment versions from earlier backlog runs, retained until loaded into the warehouse."""
        return SnapshotTable(self.location / "first-sightings")

    def exists(self, name: str) -> bool:
        return self.table(name).exists()

    def read(self, name: str, dates: Collection[str] | None = None) -> DataFrame:
        return self.table(name).read(dates)

    def write(self, name: str, df: DataFrame, mode: str) -> int:
        """Write in append, overwrite, ignore or errorifexists mode; return the row count written."""
        spec = LAKE_TABLES[check_choice("lake table", name, LAKE_TABLES)]
        return self.table(name).write(spec.conform(df), mode)
