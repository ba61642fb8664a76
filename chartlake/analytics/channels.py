"""Reports on the channels that publish charting videos."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.times import month_of
from chartlake.operators.joins import lookup
from chartlake.operators.ordered import exclusive_running_sum, rank_distinct_values
from chartlake.scratch import materialize
from chartlake.tables import CHART_KEY, INGESTION_DATE


def build_leaderboard(videos: DataFrame) -> DataFrame:
    """Rank all channels by chart entries within each month; ties share a rank.

    Ranks are derived from a histogram of entry counts to avoid sorting a month in a single task.
    """
    channel_name = F.col("channel_name")
    newest_first = -F.unix_date(F.col(INGESTION_DATE).cast("date"))
    video_stats = (
        videos.dropna(subset=["video_id", "channel_id"])
        .groupBy(
            month_of(F.col(INGESTION_DATE)).alias("chart_month"),
            "channel_id",
            "video_id",
        )
        .agg(
            F.collect_set(F.struct(*CHART_KEY)).alias("charts"),
            F.max("view_count").alias("views"),
            F.min(
                F.when(channel_name.isNotNull(), F.struct(newest_first, channel_name))
            ).alias("naming"),
        )
    )
    # Explode to one row per video and region; total only the first to avoid double counting.
    is_first_region = F.col("index") == 0
    channel_stats = materialize(
        video_stats.select(
            "*",
            F.posexplode(F.array_distinct("charts.region_code")).alias(
                "index", "region"
            ),
        )
        .groupBy("chart_month", "channel_id")
        .agg(
            F.min("naming")["channel_name"].alias("channel_name"),
            F.sum(F.when(is_first_region, F.size("charts"))).alias("chart_entries"),
            F.count_if(is_first_region).alias("video_count"),
            F.size(F.collect_set("region")).alias("region_count"),
            F.sum(F.when(is_first_region, F.col("views"))).alias("total_views"),
        )
    )
    rank_keys = ("chart_month", "chart_entries")
    rank_window = Window.partitionBy("chart_month").orderBy(F.desc("chart_entries"))
    higher_ranked_count = exclusive_running_sum("count", rank_window)
    ranks = (
        channel_stats.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, (higher_ranked_count + 1).alias("channel_rank"))
    )
    return lookup(channel_stats, ranks, rank_keys).select(
        *channel_stats.columns, "channel_rank"
    )


def compute_view_concentration(videos: DataFrame) -> DataFrame:
    """Compute each chart's view concentration by channel: top share, Herfindahl index and Gini.

    The Gini sum of pairwise differences is derived from ranks: a channel's views are added once
    for each channel with fewer views and subtracted once for each channel with more.
    """
    channel_views = (
        videos.dropna(subset=["video_id", "channel_id"])
        .filter(F.col("view_count") > 0)
        .groupBy(*CHART_KEY, "channel_id", "video_id")
        .agg(F.max("view_count").alias("views"))
        .groupBy(*CHART_KEY, "channel_id")
        .agg(F.sum(F.col("views").cast("double")).alias("views"))
    )
    views, frequency = F.col("views"), F.col("copies")
    channel_count = F.sum(frequency)
    total_views = F.sum(views * frequency)
    pairwise_diff_sum = (
        F.sum(views * frequency * (2 * F.col("smaller") + frequency))
        - channel_count * total_views
    )
    return (
        rank_distinct_values(channel_views, CHART_KEY, "views")
        .groupBy(*CHART_KEY)
        .agg(
            channel_count.alias("channel_count"),
            (F.max(views) / total_views).alias("top_share"),
            (F.sum(views**2 * frequency) / total_views**2).alias("hhi"),
            (pairwise_diff_sum / (channel_count * total_views)).alias("gini"),
        )
    )
