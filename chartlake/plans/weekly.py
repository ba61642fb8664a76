"""End-to-end plans for the weekly pipeline."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.jobs.drill import run_restart_drill
from chartlake.jobs.weekly import RetryPolicy, run_weekly
from chartlake.plans.bronze import KEPT_REGION_LIST_SQL
from chartlake.plans.silver import FLATTEN_COMMENTS_SQL, SILVER_VIDEOS_UPSERT_SQL
from chartlake.plans.sql_parts import RUN_DATES_SQL, items_sql
from chartlake.plans.trials import (
    RUN_TIME_OF_DAY,
    WAREHOUSE_ID_COLUMNS,
    create_lake_copy,
    summarise_tables,
    create_warehouse_branch,
)
from chartlake.scratch import scratch_folder
from chartlake.sources.datasets import raw_files, restore_stores
from chartlake.sources.stores import Stores


def weekly_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments inserted into the warehouse when the latest run is interrupted twice.

    The first failure occurs between the lake's video and comment loads, and the second after half
    of the new comments are written to the warehouse. Retries recover from the stored tables alone
    and must produce the same result as an uninterrupted run.
    """
    raw = raw_files(spark, data_dir)
    lake = create_lake_copy(spark, data_dir)
    warehouse = create_warehouse_branch(spark, data_dir)
    if dates := raw.run_dates():
        run_restart_drill(raw, lake, warehouse, dates, RUN_TIME_OF_DAY)
    return warehouse.gained("comments").dropna(subset=["comment_id"])


WEEKLY_RUN_RESTART_SQL = f"""
SELECT * EXCLUDE (merged) FROM (
    SELECT *, true AS merged FROM ({FLATTEN_COMMENTS_SQL})
    UNION ALL SELECT *, false FROM lake_comments WHERE ingestion_date_utc IN {RUN_DATES_SQL})
ANTI JOIN dw_comments USING (comment_id)
WHERE comment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY ingestion_date_utc, merged DESC) = 1
"""


def weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, load and export every raw run date, and summarise the exported files.

    The summary is read from the CSV exports, so it validates the whole pipeline. It counts rows
    with a non-null id per table, and also per ingestion date for video stats and comments.
    """
    responses = raw_files(spark, data_dir)
    stores = Stores.under(scratch_folder(spark, "weekly"))
    restore_stores(spark, data_dir, stores)
    if dates := responses.run_dates():
        files = run_weekly(
            responses, stores, dates, RUN_TIME_OF_DAY, RetryPolicy(pause_seconds=0)
        )
        tables = {name: file.read() for name, file in files.items()}
    else:
        tables = {name: stores.warehouse.read(name) for name in WAREHOUSE_ID_COLUMNS}
    return summarise_tables(
        tables, WAREHOUSE_ID_COLUMNS, by_date=("video_stats", "comments")
    )


WEEKLY_RUN_SQL = f"""
WITH loaded AS (
    FROM ({SILVER_VIDEOS_UPSERT_SQL}) WHERE ingestion_date_utc IN {RUN_DATES_SQL}
), regions AS (
    SELECT region_code FROM lake_regions
    UNION ALL
    FROM (SELECT item->>'$.snippet.gl' AS region_code FROM {items_sql(KEPT_REGION_LIST_SQL)})
    ANTI JOIN lake_regions USING (region_code)
    WHERE EXISTS {RUN_DATES_SQL}
)
SELECT table_name, ingestion_date_utc, count(*) AS row_count, count(DISTINCT id) AS id_count,
    sum(likes)::BIGINT AS like_sum
FROM (
    SELECT 'video_stats' AS table_name, ingestion_date_utc, video_id AS id, like_count AS likes
    FROM dw_video_stats
    UNION ALL SELECT 'video_stats', ingestion_date_utc, video_id, like_count
    FROM loaded ANTI JOIN dw_video_stats USING (video_id, region_code, ingestion_date_utc)
    UNION ALL SELECT 'comments', ingestion_date_utc, comment_id, like_count
    FROM (FROM dw_comments UNION ALL FROM ({WEEKLY_RUN_RESTART_SQL}))
    UNION ALL SELECT 'videos', 'all', video_id, NULL FROM dw_videos
    UNION ALL SELECT DISTINCT 'videos', 'all', video_id, NULL
    FROM loaded ANTI JOIN dw_videos USING (video_id)
    UNION ALL SELECT 'categories', 'all', category_key::VARCHAR, NULL FROM dw_categories
    UNION ALL SELECT 'regions', 'all', region_code, NULL FROM dw_regions
    UNION ALL SELECT 'regions', 'all', region_code, NULL
    FROM regions ANTI JOIN dw_regions USING (region_code))
WHERE id IS NOT NULL
GROUP BY ALL
"""
