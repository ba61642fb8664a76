"""Reports on charts. A chart is the list of videos for one region and run date.

The lake may contain duplicate videos within a chart, so each report first deduplicates to the grain
it needs. Data collected per video or region is then bounded by the number of run dates and regions.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartlake.functions.numbers import whole_number
from chartlake.functions.paths import file_number
from chartlake.operators.joins import lookup
from chartlake.operators.ordered import with_exclusive_running_sum
from chartlake.operators.ranking import first_row_per_group, top_n_per_group
from chartlake.scratch import materialize
from chartlake.sources.documents import BATCH_COLUMNS, read_batch_items
from chartlake.tables import (
    CATEGORY_NATURAL_KEY,
    CHART_KEY,
    CHART_ENTRY_KEY,
    INGESTION_DATE,
)

_POSITION_BITS = 32
_PAGES_PER_BUCKET_BITS = 6


def get_top_videos(videos: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` most viewed videos in each chart."""
    entries = first_row_per_group(
        videos.dropna(subset=["video_id", "view_count"]),
        CHART_ENTRY_KEY,
        [F.desc("view_count"), F.asc_nulls_last("video_title")],
    )
    return top_n_per_group(
        entries, CHART_KEY, [F.desc("view_count"), "video_id"], count, "view_rank"
    ).select(*CHART_KEY, "view_rank", "video_id", "video_title", "view_count")


def compute_chart_positions(video_files: DataFrame) -> DataFrame:
    """Compute each video's chart rank and its change since the previous chart.

    The rank can only be derived from the order of items in the raw pages.
    """
    # Unnumbered pages sort first.
    pages = video_files.withColumn(
        "page", F.coalesce(file_number(F.col("path")), F.lit(0))
    )
    sort_key = F.shiftleft("page", _POSITION_BITS) + F.col("position")
    entries = materialize(
        read_batch_items(pages, "videos", ["id"])
        .dropna(subset=["id"])
        .groupBy(*BATCH_COLUMNS, F.col("id").alias("video_id"))
        .agg(F.min(sort_key).alias("place"))
    )
    bucket = F.shiftright("place", _POSITION_BITS + _PAGES_PER_BUCKET_BITS)
    numbered_entries = _with_chart_numbers(entries, "run_date")
    ranked_entries = with_exclusive_running_sum(
        numbered_entries, "ahead", F.lit(1), BATCH_COLUMNS, ["place"], bucket
    )
    return (
        ranked_entries.withColumn("chart_rank", F.col("ahead") + 1)
        .withColumn(
            "previous_rank",
            F.when(
                _charts_since_last_appearance() == 1,
                F.lag("chart_rank").over(_video_region_window()),
            ),
        )
        .withColumn("places_gained", F.col("previous_rank") - F.col("chart_rank"))
        .select(
            *BATCH_COLUMNS, "video_id", "chart_rank", "previous_rank", "places_gained"
        )
    )


def compute_streaks(videos: DataFrame) -> DataFrame:
    """Find streaks of consecutive chart appearances per video and region.

    A week without a chart does not break a streak.
    """
    streak_number = F.count_if(~F.col("gap").eqNullSafe(1)).over(_video_region_window())
    return (
        _get_appearances(videos)
        .withColumn("streak_number", streak_number.cast("int"))
        .groupBy("video_id", "region_code", "streak_number")
        .agg(
            F.min("day").cast("string").alias("first_date"),
            F.max("day").cast("string").alias("last_date"),
            F.count("*").cast("int").alias("chart_count"),
            F.bool_or("is_latest").alias("ongoing"),
        )
    )


def compute_turnover(videos: DataFrame) -> DataFrame:
    """Count the retained, new, returning and dropped videos for each chart."""
    gap = F.col("gap")
    region_window = Window.partitionBy("region_code").orderBy(INGESTION_DATE)
    return (
        _get_appearances(videos)
        .groupBy("region_code", F.col("day").cast("string").alias(INGESTION_DATE))
        .agg(
            F.count("*").alias("video_count"),
            F.count_if(gap == 1).alias("stayed"),
            F.count_if(gap.isNull()).alias("debuted"),
            F.count_if(gap > 1).alias("returned"),
        )
        .withColumn(
            "dropped",
            F.lag("video_count", default=0).over(region_window) - F.col("stayed"),
        )
    )


def category_share(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each category's share of videos per chart, along with its regional title."""
    entries = (
        videos.dropna(subset=["video_id"])
        .groupBy(*CHART_ENTRY_KEY)
        .agg(
            F.min(whole_number(F.col("category_id"), "int")).alias("category_id"),
            F.max("view_count").alias("views"),
        )
    )
    totals = entries.groupBy(*CHART_KEY, "category_id").agg(
        F.count("*").alias("video_count"), F.sum("views").alias("total_views")
    )
    titles = categories.groupBy(*CATEGORY_NATURAL_KEY).agg(
        F.min_by("category_title", "category_key").alias("category_title")
    )
    share = F.col("video_count") / F.sum("video_count").over(
        Window.partitionBy(*CHART_KEY)
    )
    return totals.join(titles, list(CATEGORY_NATURAL_KEY), "left").select(
        *CHART_KEY,
        "category_id",
        "category_title",
        "video_count",
        share.alias("video_share"),
        "total_views",
    )


def _with_chart_numbers(entries: DataFrame, date_col: str) -> DataFrame:
    """Add `chart` (a 1-based sequence number per region), `day` (its date) and `is_latest`."""
    region_window = Window.partitionBy("region_code").orderBy(date_col)
    chart_cols = {
        "chart": F.row_number().over(region_window),
        "day": F.col(date_col).cast("date"),
        "is_latest": F.lead(date_col).over(region_window).isNull(),
    }
    charts = entries.select("region_code", date_col).distinct().withColumns(chart_cols)
    return lookup(entries, materialize(charts), ["region_code", date_col], "inner")


def _video_region_window() -> WindowSpec:
    """Return a window partitioned by video and region, ordered by chart number."""
    return Window.partitionBy("video_id", "region_code").orderBy("chart")


def _charts_since_last_appearance() -> Column:
    """Return how many charts ago the video last appeared in the region, or null if it never did."""
    return F.col("chart") - F.lag("chart").over(_video_region_window())


def _get_appearances(videos: DataFrame) -> DataFrame:
    """Return one row per video and chart, with the `gap` since it last appeared in the region."""
    entries = videos.select(*CHART_ENTRY_KEY).dropna(subset=["video_id"])
    return (
        _with_chart_numbers(entries, INGESTION_DATE)
        .drop(INGESTION_DATE)
        .distinct()
        .withColumn("gap", _charts_since_last_appearance())
    )
