"""Reports on video performance over time.

Counts are global cumulative totals, so reports take the maximum across a run's regions rather than
the sum. Data collected per video is bounded by the number of run dates and regions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.text import hashtags, null_if_empty
from chartlake.functions.times import days_between
from chartlake.operators.calendar import date_array, collect_run_dates, run_number
from chartlake.operators.ordered import exact_median
from chartlake.operators.ranking import (
    first_row_per_group,
    descending_nulls_last,
    ascending_nulls_last,
    top_n_per_group,
)
from chartlake.tables import INGESTION_DATE, GLOBAL_REGION_CODE

# Inclusive upper bound of each length band, in seconds; all other videos are "long".
_LENGTH_BANDS = {"unknown": 0, "short": 60, "medium": 1200}


def compute_view_growth(videos: DataFrame) -> DataFrame:
    """Compute the views each video gained between its consecutive snapshots."""
    video_window = Window.partitionBy("video_id").orderBy(INGESTION_DATE)
    elapsed_days = days_between(F.col("previous_date"), F.col(INGESTION_DATE))
    return (
        get_view_snapshots(videos)
        .withColumn("previous_date", F.lag(INGESTION_DATE).over(video_window))
        .withColumn(
            "views_gained", F.col("view_count") - F.lag("view_count").over(video_window)
        )
        .withColumn("views_per_day", F.col("views_gained") / elapsed_days)
    )


def get_view_snapshots(videos: DataFrame) -> DataFrame:
    """Return the maximum non-null `view_count` per video and run date."""
    return (
        videos.dropna(subset=["video_id", "view_count"])
        .groupBy("video_id", INGESTION_DATE)
        .agg(F.max("view_count").alias("view_count"))
    )


def compute_cohort_retention(videos: DataFrame) -> DataFrame:
    """Compute the share of each cohort that appears in any chart on each subsequent run date.

    A cohort is the set of videos that first charted on the same run date.
    """
    valid_videos = videos.dropna(subset=["video_id"])
    cohort_counts = (
        valid_videos.groupBy("video_id")
        .agg(F.collect_set(INGESTION_DATE).alias("dates"))
        .select(
            F.array_min("dates").alias("cohort_date"),
            F.explode("dates").alias("run_date"),
        )
        .groupBy("cohort_date", "run_date")
        .count()
    )
    cohort_date = F.col("cohort_date")
    run_date = F.col("run_date")
    return (
        cohort_counts.groupBy(cohort_date)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(run_date, "count"))).alias(
                "counts"
            )
        )
        .withColumn("run_date", F.explode(date_array(collect_run_dates(valid_videos))))
        .filter(run_date >= cohort_date)
        .select(
            cohort_date,
            run_date,
            days_between(cohort_date, run_date).alias("days_after"),
            F.element_at("counts", cohort_date).alias("cohort_size"),
            F.coalesce(F.try_element_at("counts", run_date), F.lit(0)).alias(
                "still_charting"
            ),
        )
        .withColumn("retention", F.col("still_charting") / F.col("cohort_size"))
    )


def compute_region_spread(videos: DataFrame) -> DataFrame:
    """Compute each video's origin regions, regional reach and days to enter the global chart."""
    is_global = F.col("region_code") == GLOBAL_REGION_CODE
    regions_per_run = (
        videos.dropna(subset=["video_id"])
        .groupBy("video_id", INGESTION_DATE)
        .agg(
            F.collect_set(F.when(~is_global, F.col("region_code"))).alias("countries"),
            F.bool_or(is_global).alias("worldwide"),
        )
    )
    country_count = F.size("countries")
    country_chart_date = F.when(country_count > 0, F.col(INGESTION_DATE))
    first_date = F.min(country_chart_date)
    origin_regions = F.sort_array(F.min_by("countries", country_chart_date))
    first_global_date = F.min(F.when(F.col("worldwide"), F.col(INGESTION_DATE)))
    return (
        regions_per_run.groupBy("video_id")
        .agg(
            first_date.alias("first_date"),
            F.array_join(origin_regions, ",").alias("origin_regions"),
            F.size(F.array_distinct(F.flatten(F.collect_list("countries")))).alias(
                "region_count"
            ),
            F.max(country_count).alias("peak_regions"),
            F.min_by(INGESTION_DATE, F.struct(-country_count, INGESTION_DATE)).alias(
                "peak_date"
            ),
            days_between(first_date, first_global_date).alias("days_to_global"),
        )
        .dropna(subset=["first_date"])
    )


def engagement_cube(videos: DataFrame) -> DataFrame:
    """Compute like rates by length, made-for-kids status and paid placement, with all subtotals."""
    measure_cols = ("view_count", "like_count", "content_duration_seconds")
    flag_cols = ("content_made_for_kids", "paid_product_placement")
    valid_videos = videos.dropna(subset=["video_id", "like_count"]).filter(
        F.col("view_count") > 0
    )
    latest_records = first_row_per_group(
        valid_videos,
        ["video_id"],
        descending_nulls_last(INGESTION_DATE, *measure_cols, *flag_cols),
    )
    duration = F.col("content_duration_seconds")
    bands = [
        F.when(duration <= max_seconds, band)
        for band, max_seconds in _LENGTH_BANDS.items()
    ]
    base_aggregates = latest_records.groupBy(
        F.coalesce(*bands, F.lit("long")).alias("length_band"),
        _flag_to_label(F.col("content_made_for_kids")).alias("for_kids"),
        _flag_to_label(F.col("paid_product_placement")).alias("paid"),
    ).agg(
        F.count("*").alias("video_count"),
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
    )
    return (
        base_aggregates.cube("length_band", "for_kids", "paid")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("video_count", "total_views", "total_likes")
            )
        )
        .fillna("all")
        .withColumn("like_rate", F.col("total_likes") / F.col("total_views"))
    )


def _flag_to_label(flag: Column) -> Column:
    return F.when(flag, "yes").when(~flag, "no").otherwise("unknown")


def time_to_chart(videos: DataFrame) -> DataFrame:
    """Summarize the days from publication to first chart appearance per region.

    Percentiles are exact, computed from a histogram with one bin per day.
    """
    days_to_chart = days_between(
        F.min("published_date_utc"), F.min(F.col(INGESTION_DATE).cast("date"))
    )
    histogram = (
        videos.dropna(subset=["video_id"])
        .groupBy("region_code", "video_id")
        .agg(days_to_chart.alias("days"))
        .dropna(subset=["days"])
        .groupBy("region_code", "days")
        .count()
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("days"))
        )

    region_window = Window.partitionBy("region_code")
    return (
        histogram.withColumn(
            "reached", F.sum("count").over(region_window.orderBy("days"))
        )
        .withColumn("total", F.sum("count").over(region_window))
        .groupBy("region_code")
        .agg(
            F.sum("count").alias("video_count"),
            (F.sum(F.col("days") * F.col("count")) / F.sum("count")).alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def publish_slots(videos: DataFrame) -> DataFrame:
    """Compute video counts and exact median views by audio language and UTC publish weekday/hour."""
    published_cols = ("published_date_utc", "published_time_utc")
    deduplicated_videos = first_row_per_group(
        videos.dropna(subset=["video_id", "view_count", *published_cols]),
        ["video_id"],
        [
            F.desc("view_count"),
            *ascending_nulls_last(*published_cols, "default_audio_language"),
        ],
    )
    language = null_if_empty(
        F.lower(F.substring_index("default_audio_language", "-", 1))
    )
    slot_views = deduplicated_videos.select(
        F.coalesce(language, F.lit("unknown")).alias("audio_language"),
        (F.weekday("published_date_utc") + 1).alias("publish_weekday"),
        F.substring_index("published_time_utc", ":", 1)
        .cast("int")
        .alias("publish_hour"),
        "view_count",
    )
    slot_keys = ("audio_language", "publish_weekday", "publish_hour")
    language_total = F.sum("row_count").over(Window.partitionBy("audio_language"))
    return exact_median(slot_views, slot_keys, "view_count").select(
        *slot_keys,
        F.col("row_count").alias("video_count"),
        (F.col("row_count") / language_total).alias("slot_share"),
        F.col("median").alias("median_views"),
    )


def rising_hashtags(videos: DataFrame, count: int = 20) -> DataFrame:
    """Return the title hashtags that gained the most charting videos in each run after the first."""
    hashtag_counts = (
        videos.dropna(subset=["video_id"])
        .filter(F.col("video_title").contains("#"))
        .select(
            INGESTION_DATE,
            "video_id",
            F.explode(hashtags(F.col("video_title"))).alias("hashtag"),
        )
        .groupBy(INGESTION_DATE, "hashtag")
        .agg(F.count_distinct("video_id").alias("video_count"))
        .withColumn("run", run_number(F.col(INGESTION_DATE), collect_run_dates(videos)))
    )
    previous_run_window = (
        Window.partitionBy("hashtag").orderBy("run").rangeBetween(-1, -1)
    )
    previous_count = F.coalesce(
        F.max("video_count").over(previous_run_window), F.lit(0)
    )
    hashtag_gains = (
        hashtag_counts.withColumn("previous_count", previous_count)
        .withColumn("gain", F.col("video_count") - F.col("previous_count"))
        .filter((F.col("run") > 1) & (F.col("gain") > 0))
    )
    return top_n_per_group(
        hashtag_gains, [INGESTION_DATE], [F.desc("gain"), "hashtag"], count, "gain_rank"
    ).select(
        INGESTION_DATE, "gain_rank", "hashtag", "video_count", "previous_count", "gain"
    )
