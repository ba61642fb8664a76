"""Compare how join modes handle duplicate and null keys in lake and warehouse rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.nested import named_struct
from chartlake.operators.joins import JOIN_MODES, join_on_keys
from chartlake.tables import CHART_KEY, CHART_ENTRY_KEY


def join_mode_totals(lake_videos: DataFrame, video_stats: DataFrame) -> DataFrame:
    """Compute row and view totals per chart and join mode, joining on video, region and date.

    A key with m left and n right rows joins to m * n rows. To avoid this fan-out, each side is
    pre-aggregated to row and view counts per key, and the products are summed. Every other mode
    can be derived from the full outer join, so the tables are joined only once.
    """
    is_semi_or_anti = F.col("join_mode").isin("semi", "anti")
    totals = F.when(is_semi_or_anti, F.col("left_only")).otherwise(F.col("paired"))
    measures = ("row_count", "lake_views", "warehouse_views")
    return (
        _totals_by_presence(lake_videos, video_stats)
        .withColumn(
            "join_mode", F.explode(_join_modes_for_presence("in_left", "in_right"))
        )
        .groupBy("join_mode", *CHART_KEY)
        .agg(*(F.sum(totals[name]).alias(name) for name in measures))
    )


def _totals_by_presence(lake_videos: DataFrame, video_stats: DataFrame) -> DataFrame:
    """Compute joined (`paired`) and left-side (`left_only`) totals by chart and key presence."""

    def aggregate_by_key(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(*CHART_ENTRY_KEY).agg(
            F.count("*").alias(f"{side}_rows"),
            F.sum("view_count").alias(f"{side}_views"),
        )

    joined = join_on_keys(
        aggregate_by_key(lake_videos, "left"),
        aggregate_by_key(video_stats, "right"),
        CHART_ENTRY_KEY,
        "full",
    )
    left_count, right_count = (
        F.coalesce(name, F.lit(1)) for name in ("left_rows", "right_rows")
    )
    return joined.groupBy(
        *CHART_KEY,
        F.col("left_rows").isNotNull().alias("in_left"),
        F.col("right_rows").isNotNull().alias("in_right"),
    ).agg(
        named_struct(
            row_count=F.sum(left_count * right_count),
            lake_views=F.sum(F.col("left_views") * right_count),
            warehouse_views=F.sum(F.col("right_views") * left_count),
        ).alias("paired"),
        named_struct(
            row_count=F.sum("left_rows"),
            lake_views=F.sum("left_views"),
            warehouse_views=F.lit(None).cast("bigint"),
        ).alias("left_only"),
    )


def _join_modes_for_presence(in_left: str, in_right: str) -> Column:
    """Return the join modes that retain a key, given which sides contain it."""
    left, right = F.col(in_left), F.col(in_right)
    conditions = {
        "inner": left & right,
        "left": left,
        "right": right,
        "full": left | right,
        "semi": left & right,
        "anti": left & ~right,
    }
    return F.array_compact(
        F.array(*(F.when(conditions[mode], mode) for mode in JOIN_MODES))
    )
