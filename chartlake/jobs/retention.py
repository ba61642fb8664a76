"""Delete comments (personal data) that have not appeared in any run within the retention period."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.arguments import check_run_date
from chartlake.concurrency import run_concurrently
from chartlake.operators.calendar import collect_run_dates
from chartlake.operators.joins import lookup
from chartlake.operators.sets import union_all
from chartlake.scratch import materialize, temporary_folder
from chartlake.sources.documents import read_items
from chartlake.sources.snapshots import Snapshot
from chartlake.sources.stores import Stores
from chartlake.sources.warehouse import FolderWarehouse, Warehouse
from chartlake.tables import INGESTION_DATE


def expire_comments(stores: Stores, cut_off: str) -> list[str]:
    """Delete raw comment files dated before `cut_off` and comments last seen before it.

    A comment is active if its id appears in the raw store, lake or warehouse on or after the
    cutoff; all its rows are retained regardless of age. Rows with a null id expire by their own
    date. Deletions do not affect the active set, so the job is safe to rerun after an interruption.

    Earlier table versions become unreadable. Returns the folders that still hold their files,
    which must be expired to complete the deletion. Exported files are removed by the next export.
    Tables managed by streaming jobs are not modified.
    """
    check_run_date(cut_off)
    warehouse = stores.warehouse
    batches = stores.raw.batches
    tables = [stores.lake.table("comments"), stores.lake.first_sightings]
    if isinstance(warehouse, FolderWarehouse):
        tables.append(warehouse.table("comments"))
    tables = [table for table in tables if table.exists()]
    with temporary_folder(warehouse.spark, "retention") as temp_dir:
        active_ids = materialize(_get_active_comment_ids(stores, cut_off), temp_dir)
        delete_tasks = [
            partial(_delete_expired_rows, table.snapshot(), active_ids, cut_off)
            for table in tables
        ]
        if not isinstance(warehouse, FolderWarehouse):
            delete_tasks.append(
                partial(_delete_from_database, warehouse, active_ids, cut_off)
            )
        run_concurrently(
            warehouse.spark,
            partial(_delete_expired_files, batches.snapshot(), cut_off),
            *delete_tasks,
        )
    return [folder for table in (*tables, batches) for folder in table.forget_history()]


def _get_active_comment_ids(stores: Stores, cut_off: str) -> DataFrame:
    recent_runs = [date for date in stores.raw.run_dates() if date >= cut_off]
    raw_ids = read_items(stores.raw.files("comments", recent_runs), "comments", ["id"])
    loaded_id_dfs = (
        layer.read("comments")
        .filter(F.col(INGESTION_DATE) >= cut_off)
        .select("comment_id")
        for layer in (stores.lake, stores.warehouse)
    )
    return (
        union_all([raw_ids.selectExpr("id AS comment_id"), *loaded_id_dfs])
        .dropna()
        .distinct()
    )


def _filter_rows_before_cutoff(
    df: DataFrame, current: DataFrame, cut_off: str, how: str
) -> DataFrame:
    return lookup(
        df.filter(F.col(INGESTION_DATE) < cut_off), current, ["comment_id"], how
    )


def _get_retained_rows(df: DataFrame, current: DataFrame, cut_off: str) -> DataFrame:
    return df.filter(F.col(INGESTION_DATE) >= cut_off).unionByName(
        _filter_rows_before_cutoff(df, current, cut_off, "semi")
    )


def _delete_expired_rows(table: Snapshot, current: DataFrame, cut_off: str) -> None:
    """Delete expired rows, rewriting only the affected dates if the table is partitioned."""
    affected_dates = collect_run_dates(
        _filter_rows_before_cutoff(table.read(), current, cut_off, "anti")
    )
    if affected_dates and table.table.partition_by:
        table.replace_partitions(
            affected_dates,
            _get_retained_rows(table.read(affected_dates), current, cut_off),
        )
    elif affected_dates:
        table.overwrite(_get_retained_rows(table.read(), current, cut_off))


def _delete_from_database(
    warehouse: Warehouse, current: DataFrame, cut_off: str
) -> None:
    comments = warehouse.read("comments")
    if not _filter_rows_before_cutoff(comments, current, cut_off, "anti").isEmpty():
        warehouse.write(
            "comments", _get_retained_rows(comments, current, cut_off), "overwrite"
        )


def _delete_expired_files(batches: Snapshot, cut_off: str) -> None:
    is_comment_file = F.col("kind") == "comments"
    expired_dates = [date for date in batches.partitions if date < cut_off]
    if expired_dates and (
        affected_dates := collect_run_dates(
            batches.read(expired_dates).filter(is_comment_file), "run_date"
        )
    ):
        batches.replace_partitions(
            affected_dates, batches.read(affected_dates).filter(~is_comment_file)
        )
