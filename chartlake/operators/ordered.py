"""Window calculations over groups too large for one task.

Each group is bucketed by an expression that is non-decreasing in the group's sort order, such as
the magnitude of a number. Rows are sorted within buckets, and only per-bucket summaries are
combined across buckets. Keys and buckets must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartlake.functions.numbers import magnitude
from chartlake.operators.skew import HotKeys

_ROWS_PER_BUCKET_BITS = 17


def exclusive_running_sum(weight: str | Column, window: WindowSpec) -> Column:
    """Sum `weight` over the preceding rows of an ordered window, returning 0 for the first row."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(weight).over(preceding), F.lit(0))


def with_exclusive_running_sum(
    df: DataFrame,
    output: str,
    weight: Column,
    keys: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
) -> DataFrame:
    """Add the sum of `weight` over the preceding rows of the group. Scans `df` twice."""
    bucketed = df.withColumn("_bucket", bucket)
    bucket_keys = [*keys, "_bucket"]
    offset = exclusive_running_sum(
        "_weight", Window.partitionBy(*keys).orderBy("_bucket")
    )
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(*bucket_keys, offset.alias("_offset"))
    )
    local_sum = exclusive_running_sum(
        weight, Window.partitionBy(*bucket_keys).orderBy(*order)
    )
    # The window output already has the partitioning and ordering that a sort-merge join needs.
    return (
        bucketed.withColumn("_within", local_sum)
        .join(offsets.hint("merge"), bucket_keys)
        .select(*df.columns, (F.col("_offset") + F.col("_within")).alias(output))
    )


def with_lag(
    df: DataFrame,
    output: str,
    value_col: str,
    keys: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """Add `value_col` from the previous row in the group, like `lag`. `order` must have no ties.

    Only groups with hot keys are bucketed; the rest use a regular window and a single shuffle.
    """
    hot_keys = HotKeys.find(df, keys)
    plain_lag = F.lag(value_col).over(Window.partitionBy(*keys).orderBy(*order))
    if not hot_keys:
        return df.withColumn(output, plain_lag)
    # After a global sort, IDs increase in sort order, giving even buckets for any distribution.
    bucket = F.shiftright(F.monotonically_increasing_id(), _ROWS_PER_BUCKET_BITS)
    bucketed = (
        df.filter(hot_keys.is_hot).orderBy(*keys, *order).withColumn("_bucket", bucket)
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    hot_df = bucketed.withColumns(
        {
            output: F.lag(value_col).over(bucket_window),
            "_opens": F.lag("_bucket").over(bucket_window).isNull(),
            "_closes": F.lead("_bucket").over(bucket_window).isNull(),
        }
    )
    # Interior rows stay in their bucket; only each bucket's first and last rows share a partition.
    interior_bucket = F.when(~F.col("_opens") & ~F.col("_closes"), F.col("_bucket"))
    boundary_window = Window.partitionBy(*keys, interior_bucket).orderBy(*order)
    lagged = F.when(F.col("_opens"), F.lag(value_col).over(boundary_window)).otherwise(
        F.col(output)
    )
    non_hot_df = df.filter(~hot_keys.is_hot).withColumn(output, plain_lag)
    return non_hot_df.union(hot_df.select(*df.columns, lagged))


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows equal to (`copies`) and less than (`smaller`) each distinct value per group."""
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    return with_exclusive_running_sum(
        value_counts,
        "smaller",
        F.col("copies"),
        keys,
        [value_col],
        magnitude(F.col(value_col)),
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute `row_count` and `median` per group, averaging the two middle values for even counts.

    Per-bucket counts identify the buckets containing the median, and only those are sorted. Scans
    `df` twice. `value_col` must not contain nulls.
    """
    bucketed = df.select(*keys, value_col, magnitude(F.col(value_col)).alias("_bucket"))
    bucket_keys = [*keys, "_bucket"]
    group_window = Window.partitionBy(*keys)
    doubled_start = 2 * F.col("_before")
    doubled_end = 2 * (F.col("_before") + F.col("count"))
    contains_median = F.col("row_count").between(doubled_start, doubled_end)
    median_buckets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .withColumn("row_count", F.sum("count").over(group_window))
        .withColumn(
            "_before", exclusive_running_sum("count", group_window.orderBy("_bucket"))
        )
        .filter(contains_median)
        .drop("count")
    )
    local_sum = exclusive_running_sum(
        "count", Window.partitionBy(*bucket_keys).orderBy(value_col)
    )
    return (
        bucketed.groupBy(*bucket_keys, value_col)
        .count()
        .join(median_buckets, bucket_keys)
        .withColumn("_before", F.col("_before") + local_sum)
        .filter(contains_median)
        .groupBy(*keys, "row_count")
        .agg(F.avg(value_col).alias("median"))
    )
