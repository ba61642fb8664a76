"""Merge rows into a stored table, rewriting only the affected partitions."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.calendar import collect_run_dates
from chartlake.operators.joins import select_join_keys
from chartlake.operators.merge import replace_rows
from chartlake.scratch import materialize_with_metric, temporary_folder
from chartlake.sources.snapshots import Snapshot, SnapshotTable

CombineFn = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def merge_into(
    table: SnapshotTable,
    source_df: DataFrame,
    keys: Sequence[str],
    combine_fn: CombineFn = replace_rows,
) -> None:
    """Merge `source_df` into the table with `combine_fn` in one commit, creating it if missing.

    If the partition column is not a merge key, a row may change partitions. A key-only scan finds
    its old partition, which is rewritten in the same commit, so readers never see the row
    duplicated or missing.
    """
    snapshot = table.snapshot()
    if not snapshot.exists:
        snapshot.overwrite(source_df)
        return
    with temporary_folder(table.location.spark, "merge") as scratch_dir:
        partition_values = F.collect_set(table.partition_by[0])
        merge_staged(
            snapshot,
            *materialize_with_metric(source_df, partition_values, scratch_dir),
            keys,
            combine_fn
        )


def merge_staged(
    snapshot: Snapshot,
    source_df: DataFrame,
    partitions: Collection[str],
    keys: Sequence[str],
    combine_fn: CombineFn = replace_rows,
) -> None:
    """Merge materialized rows with known `partitions` into an existing table; see `merge_into`."""
    partition_column = snapshot.table.partition_by[0]
    affected_partitions = set(partitions)
    if affected_partitions and partition_column not in keys:
        other_partitions_df = snapshot.read(
            set(snapshot.partitions) - affected_partitions
        )
        moved_df = other_partitions_df.join(
            select_join_keys(source_df, keys), list(keys), "semi"
        )
        affected_partitions.update(collect_run_dates(moved_df, partition_column))
    if affected_partitions:
        merged_df = combine_fn(snapshot.read(affected_partitions), source_df, keys)
        snapshot.replace_partitions(
            affected_partitions, merged_df.selectExpr(*snapshot.schema.names)
        )
