"""Rebuild the lake and warehouse using only an archive of raw files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.arguments import check_clock
from chartlake.jobs.weekly import DEFAULT_RETRY, RetryPolicy, load_runs
from chartlake.operators.sets import union_all
from chartlake.quality.raw import UNUSABLE_STATUSES, file_status
from chartlake.scratch import materialize, materialize_with_metric, temporary_folder
from chartlake.sources.documents import DECLARED_FIELDS, count_items
from chartlake.sources.lake import Lake
from chartlake.sources.raw import FileTables, filter_by_kind
from chartlake.sources.raw_folder import RawFolder
from chartlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def rebuild(
    archive: RawFolder,
    lake: Lake,
    warehouse: Warehouse,
    clock: str | None = None,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> DataFrame:
    """Load all archived runs in chronological order. Safe to rerun after an interruption.

    Returns the `path` and `status` of each unusable file: `unmatched` if it breaks the archive's
    naming convention, otherwise `blank`, `malformed` or `no_items` under its canonical path.
    """
    warehouse.require_tables()
    dates = archive.run_dates()
    clock = check_clock(clock)
    lookup_files = [
        archive.files(k).withColumn("kind", F.lit(k)) for k in ("regions", "categories")
    ]
    with temporary_folder(warehouse.spark, "archive") as temp_dir:
        # Opening many small files dominates the cost, so compact them once up front.
        files = materialize(
            union_all([*lookup_files, archive.batch_files(dates)]), temp_dir
        )
        if dates:
            compacted_source = FileTables(
                {kind: filter_by_kind(files, kind) for kind in DECLARED_FIELDS}
            )
            load_runs(compacted_source, lake, warehouse, dates, clock, retry)
        status = file_status(F.col("body"), count_items(F.col("body"))).alias("status")
        unusable_df = files.select("path", status).filter(
            F.col("status").isin(*UNUSABLE_STATUSES)
        )
        unmatched_df = archive.unmatched_files().select("name", F.lit("unmatched"))
        report, file_count = materialize_with_metric(
            unusable_df.union(unmatched_df), F.count("*")
        )
    log.info("rebuilt %d runs; %d files were unusable", len(dates), file_count)
    return report
