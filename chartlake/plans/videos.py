"""Reports on video performance over time."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.analytics import videos
from chartlake.sources.datasets import read_table


def video_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the views each video gained between the runs in which it appeared.

    Returns one row per video and run with a non-null view count. `views_per_day` accounts for
    missed runs and weeks off the charts. The gain is null in a video's first row.
    """
    return videos.compute_view_growth(read_table(spark, data_dir, "lake_videos"))


VIDEO_VIEW_GROWTH_SQL = """
SELECT *, lag(ingestion_date_utc) OVER w AS previous_date,
    view_count - lag(view_count) OVER w AS views_gained,
    views_gained / (ingestion_date_utc::DATE - previous_date::DATE) AS views_per_day
FROM (
    SELECT video_id, ingestion_date_utc, max(view_count) AS view_count FROM lake_videos
    WHERE video_id IS NOT NULL AND view_count IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY video_id ORDER BY ingestion_date_utc)
"""


def chart_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each run's new videos that still chart in later runs.

    A cohort is the set of videos that first charted on the same date. Each cohort has one row for
    that run and for every later run, even when retention is zero.
    """
    return videos.compute_cohort_retention(read_table(spark, data_dir, "lake_videos"))


CHART_COHORT_RETENTION_SQL = """
WITH seen AS (
    SELECT DISTINCT video_id, ingestion_date_utc AS run_date FROM lake_videos
    WHERE video_id IS NOT NULL
)
SELECT cohort_date, run_date, (run_date::DATE - cohort_date::DATE)::INT AS days_after,
    count(*) AS cohort_size, count(seen.video_id) AS still_charting,
    count(seen.video_id) / count(*) AS retention
FROM (SELECT video_id, min(run_date) AS cohort_date FROM seen GROUP BY ALL)
JOIN (SELECT DISTINCT run_date FROM seen) ON run_date >= cohort_date
LEFT JOIN seen USING (video_id, run_date)
GROUP BY ALL
"""


def video_region_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each video's origin regions, regional reach and time to reach the global chart.

    The global chart is not counted as a region. `days_to_global` is negative if the video charted
    globally first, and null if it never charted globally.
    """
    return videos.compute_region_spread(read_table(spark, data_dir, "lake_videos"))


VIDEO_REGION_SPREAD_SQL = """
WITH countries AS (
    SELECT *, min(day) OVER (PARTITION BY video_id) AS first_date,
        count(*) OVER (PARTITION BY video_id, day) AS reach
    FROM (
        SELECT DISTINCT video_id, region_code, ingestion_date_utc AS day FROM lake_videos
        WHERE video_id IS NOT NULL AND region_code <> 'GL')
), worldwide AS (
    SELECT video_id, min(ingestion_date_utc)::DATE AS global_date FROM lake_videos
    WHERE region_code = 'GL' GROUP BY ALL
)
SELECT video_id, first_date,
    string_agg(region_code, ',' ORDER BY region_code) FILTER (day = first_date) AS origin_regions,
    count(DISTINCT region_code)::INT AS region_count, max(reach)::INT AS peak_regions,
    first(day ORDER BY reach DESC, day) AS peak_date,
    (global_date - first_date::DATE)::INT AS days_to_global
FROM countries LEFT JOIN worldwide USING (video_id) GROUP BY ALL
"""


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute like rates by length, made-for-kids status and paid placement, with all subtotals.

    Each video is deduplicated to its latest record with views and likes. It is `short` up to one
    minute and `medium` up to twenty. Rolled-up dimensions are labelled `all`.
    """
    return videos.engagement_cube(read_table(spark, data_dir, "lake_videos"))


ENGAGEMENT_CUBE_SQL = """
SELECT coalesce(band, 'all') AS length_band, coalesce(kids, 'all') AS for_kids,
    coalesce(placement, 'all') AS paid, count(*) AS video_count,
    sum(view_count)::BIGINT AS total_views, sum(like_count)::BIGINT AS total_likes,
    sum(like_count) / sum(view_count) AS like_rate
FROM (
    SELECT view_count, like_count,
        CASE WHEN content_duration_seconds <= 0 THEN 'unknown'
            WHEN content_duration_seconds <= 60 THEN 'short'
            WHEN content_duration_seconds <= 1200 THEN 'medium' ELSE 'long' END AS band,
        coalesce(['no', 'yes'][content_made_for_kids::INT + 1], 'unknown') AS kids,
        coalesce(['no', 'yes'][paid_product_placement::INT + 1], 'unknown') AS placement
    FROM lake_videos WHERE video_id IS NOT NULL AND view_count > 0 AND like_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id
        ORDER BY ingestion_date_utc DESC, view_count DESC, like_count DESC,
            content_duration_seconds DESC, content_made_for_kids DESC, paid_product_placement DESC
        ) = 1)
GROUP BY CUBE (band, kids, placement) HAVING count(*) > 0
"""


def time_to_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the days from publication to first chart appearance in each region.

    Returns one row per region. The median and 90th percentile are exact and discrete (observed
    values, without interpolation).
    """
    return videos.time_to_chart(read_table(spark, data_dir, "lake_videos"))


TIME_TO_CHART_SQL = """
SELECT region_code, count(*) AS video_count, avg(wait) AS mean_days,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_days,
    list(wait ORDER BY wait)[(count(*) * 9 + 9) // 10] AS p90_days, max(wait) AS max_days
FROM (
    SELECT region_code, (min(ingestion_date_utc)::DATE - min(published_date_utc))::INT AS wait
    FROM lake_videos WHERE video_id IS NOT NULL GROUP BY region_code, video_id)
WHERE wait IS NOT NULL GROUP BY region_code
"""


def publish_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report video counts and median views by audio language, publish weekday and hour.

    Each video is deduplicated to its record with the most views, and regional variants of a
    language are grouped together. Weekdays start at 1 for Monday; weekdays and hours are in UTC.
    """
    return videos.publish_slots(read_table(spark, data_dir, "lake_videos"))


PUBLISH_SLOTS_SQL = """
SELECT audio_language, publish_weekday, publish_hour, count(*) AS video_count,
    count(*) / sum(count(*)) OVER (PARTITION BY audio_language) AS slot_share,
    median(view_count::DOUBLE) AS median_views
FROM (
    SELECT view_count, isodow(published_date_utc)::INT AS publish_weekday,
        hour(published_time_utc::TIME)::INT AS publish_hour,
        coalesce(nullif(lower(split_part(default_audio_language, '-', 1)), ''), 'unknown')
            AS audio_language
    FROM lake_videos
    WHERE video_id IS NOT NULL AND published_date_utc IS NOT NULL
        AND published_time_utc IS NOT NULL AND view_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_id
        ORDER BY view_count DESC, published_date_utc, published_time_utc, default_audio_language
        ) = 1)
GROUP BY 1, 2, 3
"""


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 title hashtags that gained the most charting videos in each run.

    Hashtags are case-insensitive and counted by distinct videos across all charts. Only increases
    over the previous run are ranked, so the first run has no rows.
    """
    return videos.rising_hashtags(read_table(spark, data_dir, "lake_videos"))


RISING_HASHTAGS_SQL = r"""
WITH tags AS (
    SELECT ingestion_date_utc, run, hashtag, count(DISTINCT video_id) AS videos
    FROM (
        SELECT *, unnest(regexp_extract_all(lower(video_title), '#([\p{L}\p{N}_]+)', 1)) AS hashtag
        FROM (SELECT *, dense_rank() OVER (ORDER BY ingestion_date_utc) AS run FROM lake_videos))
    GROUP BY ALL
), gains AS (
    SELECT t.ingestion_date_utc, t.hashtag, t.videos AS video_count,
        coalesce(p.videos, 0) AS previous_count, video_count - previous_count AS gain
    FROM tags t LEFT JOIN tags p ON p.hashtag = t.hashtag AND p.run = t.run - 1 WHERE t.run > 1
)
SELECT ingestion_date_utc,
    (row_number() OVER (PARTITION BY ingestion_date_utc ORDER BY gain DESC, hashtag))::INT
        AS gain_rank,
    hashtag, video_count, previous_count, gain
FROM gains WHERE gain > 0 QUALIFY gain_rank <= 20
"""
