"""Data marts for reporting."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.jobs import marts
from chartlake.scratch import scratch_folder
from chartlake.sources.datasets import LayerReader, read_table


def video_stats_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table joined to its video, category and region dimensions.

    Reporting tools can query this denormalized table without joins. It has exactly one row per
    video, region and run date, even if the warehouse has duplicates. Unmatched names are null.
    """
    warehouse = LayerReader(spark, data_dir, "dw")
    return marts.write_video_stats_mart(warehouse, scratch_folder(spark, "mart")).read()


VIDEO_STATS_MART_SQL = """
WITH facts AS (
    SELECT video_id, region_code, ingestion_date_utc, max(view_count) AS view_count,
        max(like_count) AS like_count, max(comment_count) AS comment_count
    FROM dw_video_stats WHERE video_id IS NOT NULL GROUP BY ALL
), videos AS (
    FROM dw_videos QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY category_key, video_title, channel_name) = 1
)
SELECT video_id, f.region_code, ingestion_date_utc,
    (SELECT min(region_name) FROM dw_regions r WHERE r.region_code = f.region_code) AS region_name,
    video_title, channel_name, category_title, view_count, like_count, comment_count
FROM facts f LEFT JOIN videos USING (video_id) LEFT JOIN dw_categories USING (category_key)
"""


def video_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each video's title, channel name and category.

    The warehouse keeps only a video's first-seen attributes. Here each change creates a version,
    valid from its run date until the next version starts; `valid_to` is null for the current one.
    """
    videos_df = read_table(spark, data_dir, "lake_videos")
    return marts.write_video_history(videos_df, scratch_folder(spark, "history")).read()


VIDEO_ATTRIBUTE_HISTORY_SQL = """
WITH states AS (
    SELECT video_id, ingestion_date_utc AS valid_from, min(video_title) AS video_title,
        min(channel_name) AS channel_name, min(category_id) AS category_id
    FROM lake_videos WHERE video_id IS NOT NULL GROUP BY ALL
), changes AS (
    FROM states QUALIFY [video_title, channel_name, category_id] IS DISTINCT FROM
        lag([video_title, channel_name, category_id])
            OVER (PARTITION BY video_id ORDER BY valid_from)
)
SELECT video_id, (row_number() OVER w)::INT AS version, video_title, channel_name, category_id,
    valid_from, lead(valid_from) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY video_id ORDER BY valid_from)
"""
