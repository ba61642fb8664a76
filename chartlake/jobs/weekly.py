"""Weekly pipeline: land raw files, load the lake, load the warehouse and export."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import functions as F

from chartlake.arguments import RunDates, check_clock, check_run_dates
from chartlake.jobs.bronze import land
from chartlake.jobs.export import export_tables
from chartlake.jobs.gold import load_warehouse
from chartlake.jobs.silver import load_lake
from chartlake.operators.calendar import filter_by_dates
from chartlake.sources.csv_file import CsvFile
from chartlake.sources.lake import Lake
from chartlake.sources.raw import RawFiles
from chartlake.sources.stores import Stores
from chartlake.sources.warehouse import Warehouse
from chartlake.tables import INGESTION_DATE

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for failed stages. Stages are stateless apart from their persisted output."""

    retries: int = 3
    pause_seconds: float = 60

    def run(self, stage: Callable[..., Result], *args, **kwargs) -> Result:
        """Run a stage with retries. Bad arguments and missing inputs are permanent and fail fast."""
        for _ in range(self.retries):
            try:
                return stage(*args, **kwargs)
            except (ValueError, FileNotFoundError):
                raise
            except Exception as error:
                log.warning("%s failed and will start over: %s", stage.__name__, error)
                time.sleep(self.pause_seconds)
        return stage(*args, **kwargs)


DEFAULT_RETRY = RetryPolicy()


def run_weekly(
    responses: RawFiles,
    stores: Stores,
    run_dates: RunDates,
    clock: str | None = None,
    retry: RetryPolicy = DEFAULT_RETRY,
    late_files: bool = False,
) -> dict[str, CsvFile]:
    """Run the pipeline for one or more dates, aborting if a stage exhausts its retries.

    Each stage reads only the previous stage's persisted output. Returns exported files by table.
    """
    dates = check_run_dates(run_dates)
    clock = check_clock(clock)
    retry.run(land, responses, stores.raw, dates, late_files)
    load_runs(stores.raw, stores.lake, stores.warehouse, dates, clock, retry)
    return retry.run(export_tables, stores.warehouse, stores.export_folder, dates[-1])


def load_runs(
    raw: RawFiles,
    lake: Lake,
    warehouse: Warehouse,
    run_dates: Sequence[str],
    clock: str,
    retry: RetryPolicy,
) -> None:
    """Batch-load run dates into the lake and warehouse, with the same result as sequential loads.

    Order matters only for comments: the warehouse keeps the first-seen version and the lake keeps
    the latest. Lake tables are written directly in their final state, while first-seen comments
    remain staged until the warehouse load succeeds, so they survive repeated failures. Each table
    is merged once, regardless of how many weeks are backfilled.
    """
    retry.run(load_lake, raw, lake, run_dates, clock, first_sightings=True)
    retry.run(hand_over, lake, warehouse, run_dates)


def hand_over(lake: Lake, warehouse: Warehouse, run_dates: RunDates) -> None:
    """Load the warehouse using first-seen comments, then clear the loaded dates from staging."""
    dates = check_run_dates(run_dates)
    staging = lake.first_sightings.snapshot()
    first_seen_comments = (
        filter_by_dates(staging.read(), dates) if staging.folders else None
    )
    load_warehouse(lake, warehouse, dates, first_seen_comments)
    if staging.folders:
        staging.overwrite(staging.read().filter(~F.col(INGESTION_DATE).isin(*dates)))
