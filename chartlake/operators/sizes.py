"""Helpers based on the query planner's size estimates. None of them triggers a Spark job."""

from pyspark.sql import DataFrame

# By default, Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20
# The amount of compressed text that justifies a separate task.
_TEXT_BYTES_PER_TASK = 512 << 10
# A smaller increase in parallelism is not worth the shuffle.
_MIN_SPEED_UP = 3


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate: the file size for a scan, an overestimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the session's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition data that is expensive to parse if its scan would leave most cores idle.

    JSON and free text compress so well that a file too small to split can take seconds to parse.
    Streaming DataFrames, and those with enough files or bytes for all cores, are returned unchanged.
    """
    if df.isStreaming:
        return df
    size = estimate_size_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size // _TEXT_BYTES_PER_TASK
    )
    split_threshold = num_tasks // _MIN_SPEED_UP
    if (
        size // _MIN_SPLIT_BYTES < split_threshold
        and len(df._jdf.inputFiles()) <= split_threshold
    ):
        return df.repartition(num_tasks)
    return df
