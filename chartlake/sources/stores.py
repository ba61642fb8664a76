"""The standard storage layout of a deployment."""

from collections.abc import Mapping
from dataclasses import dataclass

from chartlake.sources.lake import Lake
from chartlake.sources.raw import RawStore
from chartlake.sources.storage import Location
from chartlake.sources.warehouse import FolderWarehouse, Warehouse


@dataclass(frozen=True)
class Stores:
    """The four stores that a weekly run writes to."""

    raw: RawStore
    lake: Lake
    warehouse: Warehouse
    export_folder: Location

    @classmethod
    def under(
        cls,
        root: Location,
        warehouse: Warehouse | None = None,
        lake_names: Mapping[str, str] | None = None,
    ) -> "Stores":
        """Build the stores under `root`, optionally with a separate warehouse (e.g. a database)."""
        return cls(
            RawStore(root / "raw"),
            Lake(root / "lake", lake_names),
            warehouse or FolderWarehouse(root / "warehouse"),
            root / "export",
        )
