"""Test recovery by injecting failures at two critical points of a run and retrying."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.arguments import RunDates, check_clock, check_run_dates
from chartlake.jobs.weekly import RetryPolicy, load_runs
from chartlake.sources.lake import Lake
from chartlake.sources.raw import RawFiles
from chartlake.sources.warehouse import Warehouse


class InjectedFailure(RuntimeError):
    """Raised to simulate a failure during a recovery drill."""


class FailBeforeComments(RawFiles):
    """Fails the first request for comment files, interrupting the load after the video merge."""

    def __init__(self, raw: RawFiles):
        self._raw = raw
        self.stopped = False

    def files(self, kind: str, run_dates: Collection[str] | None = None) -> DataFrame:
        if kind == "comments" and not self.stopped:
            self.stopped = True
            raise InjectedFailure("stopped between the lake's video and comment tables")
        return self._raw.files(kind, run_dates)


class FailDuringCommentAppend(Warehouse):
    """Fails the first write to the comments table after committing about half of its rows."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.database, warehouse.assigns_keys)
        self._warehouse = warehouse
        self.stopped = False

    def exists(self, name: str) -> bool:
        return self._warehouse.exists(name)

    def read(self, name: str, dates: Collection[str] | None = None) -> DataFrame:
        return self._warehouse.read(name, dates)

    def write(self, name: str, df: DataFrame, mode: str) -> int:
        if name == "comments" and not self.stopped:
            self.stopped = True
            self._warehouse.write(name, df.filter(F.xxhash64("comment_id") < 0), mode)
            raise InjectedFailure(
                "stopped inside the append to the warehouse's comment table"
            )
        return self._warehouse.write(name, df, mode)


def run_restart_drill(
    raw: RawFiles,
    lake: Lake,
    warehouse: Warehouse,
    run_dates: RunDates,
    ingestion_time: str | None = None,
) -> None:
    """Load the lake and warehouse for the run dates, injecting two failures into the latest run."""
    *earlier_dates, latest_date = check_run_dates(run_dates)
    ingestion_time = check_clock(ingestion_time)
    retry_policy = RetryPolicy(pause_seconds=0)
    if earlier_dates:
        load_runs(raw, lake, warehouse, earlier_dates, ingestion_time, retry_policy)
    load_runs(
        FailBeforeComments(raw),
        lake,
        FailDuringCommentAppend(warehouse),
        [latest_date],
        ingestion_time,
        retry_policy,
    )
