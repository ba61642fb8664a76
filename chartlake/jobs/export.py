"""Export warehouse tables to CSV for consumers without warehouse access."""

import logging
from collections.abc import Sequence
from functools import partial

from chartlake.arguments import check_choice, check_run_date
from chartlake.concurrency import map_concurrently
from chartlake.sources.csv_file import QUOTE, CsvFile, write_csv_file
from chartlake.sources.lake import TableReader
from chartlake.sources.storage import Location
from chartlake.tables import WAREHOUSE_TABLES

log = logging.getLogger(__name__)


def export_tables(
    warehouse: TableReader,
    folder: Location,
    run_date: str,
    tables: Sequence[str] = tuple(WAREHOUSE_TABLES),
    escape: str = QUOTE,
) -> dict[str, CsvFile]:
    """Export each table in full to `<table>.csv` in `folder`, overwriting any previous export."""
    check_run_date(run_date)
    table_names = [
        check_choice("warehouse table", name, WAREHOUSE_TABLES) for name in tables
    ]
    log.info("exporting %s after the run of %s", ", ".join(table_names), run_date)
    export = partial(export_table, warehouse, folder=folder, escape=escape)
    return dict(zip(table_names, map_concurrently(folder.spark, export, table_names)))


def export_table(
    warehouse: TableReader, name: str, folder: Location, escape: str = QUOTE
) -> CsvFile:
    """Export one table to CSV, using the `escape` character to escape quotes inside values."""
    name = check_choice("warehouse table", name, WAREHOUSE_TABLES)
    return write_csv_file(warehouse.read(name), folder, f"{name}.csv", escape)
