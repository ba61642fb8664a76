"""Data quality checks for the lake and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.plans.silver import FLATTEN_COMMENTS_SQL, VIDEO_ITEMS_SQL
from chartlake.quality import join_modes, lake, warehouse
from chartlake.sources.datasets import LayerReader, read_table, read_tables


def repeated_merge_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate merge keys in the lake's video table.

    Reports double-count these rows unless they deduplicate first. A `version_count` of 1 means
    the rows are exact duplicates; a higher count means their values conflict.
    """
    return lake.repeated_merge_keys(read_table(spark, data_dir, "lake_videos"))


REPEATED_MERGE_KEYS_SQL = """
SELECT video_id, region_code, ingestion_date_utc, count(*) AS row_count,
    count(DISTINCT v) AS version_count, min(view_count) AS min_views, max(view_count) AS max_views
FROM lake_videos v WHERE video_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each video table column per run to detect fields that are no longer populated.

    The null, blank, distinct and most frequent value counts are exact. A column whose
    `top_count` approaches `row_count` is effectively constant.
    """
    return lake.profile_columns(read_table(spark, data_dir, "lake_videos"))


LAKE_COLUMN_PROFILE_SQL = """
SELECT ingestion_date_utc, column_name, count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
    count(DISTINCT cell) AS distinct_count,
    coalesce(list_max(map_values(histogram(cell))), 0)::BIGINT AS top_count
FROM (SELECT COLUMNS(*)::VARCHAR FROM lake_videos)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingestion_date_utc))))
GROUP BY ALL
"""


def chart_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missed weekly runs and charts with unusually few videos.

    After a region's first chart, one is expected every Wednesday. A chart is `missing` if it has no
    videos, and `short` if its video count is below half the median of the previous four charts.
    """
    return lake.chart_volume_alerts(read_table(spark, data_dir, "lake_videos"))


CHART_VOLUME_ALERTS_SQL = """
WITH days AS (
    SELECT region_code, unnest(generate_series(
        min(ingestion_date_utc)::DATE, (SELECT max(ingestion_date_utc)::DATE FROM lake_videos),
        INTERVAL 1 DAY))::DATE::VARCHAR AS ingestion_date_utc
    FROM lake_videos GROUP BY region_code
), due AS (
    SELECT region_code, ingestion_date_utc AS run_date, count(DISTINCT video_id) AS video_count
    FROM days LEFT JOIN lake_videos USING (region_code, ingestion_date_utc)
    WHERE isodow(ingestion_date_utc::DATE) = 3 GROUP BY ALL
)
SELECT * FROM (
    SELECT region_code, run_date, if(video_count = 0, 'missing', 'short') AS alert, video_count, (
        SELECT median(video_count)::DOUBLE FROM (
            FROM due e
            WHERE e.region_code = d.region_code AND e.run_date < d.run_date AND e.video_count > 0
            ORDER BY e.run_date DESC LIMIT 4)) AS usual_count
    FROM due d)
WHERE video_count = 0 OR video_count < usual_count / 2
"""


def comment_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts, updates and ingestion date changes from each run's comment merge.

    This is a dry run; nothing is written. Returns one row per run and incoming comment. Updates
    include the previous ingestion date, the like count delta and whether the text changed.
    """
    tables = read_tables(spark, data_dir, "comment_files", "lake_comments")
    return lake.comment_merge_changes(*tables)


COMMENT_MERGE_CHANGES_SQL = f"""
SELECT ingestion_date_utc AS run_date, comment_id,
    if(row_number() OVER w = 1, 'insert', 'update') AS action,
    lag(ingestion_date_utc) OVER w AS previous_date,
    like_count::BIGINT - lag(like_count) OVER w AS like_change,
    CASE WHEN row_number() OVER w > 1 THEN
        author_comment_original IS DISTINCT FROM lag(author_comment_original) OVER w
    END AS text_changed
FROM (
    SELECT *, true AS incoming FROM ({FLATTEN_COMMENTS_SQL})
    UNION ALL SELECT *, false FROM lake_comments)
WHERE comment_id IS NOT NULL
WINDOW w AS (PARTITION BY comment_id ORDER BY incoming, ingestion_date_utc)
QUALIFY incoming
"""


def falling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cumulative view, like or comment counts that decreased since the previous observation.

    Returns one row per video, run date and decreased metric, with the previous total and date.
    Runs in which the count was hidden (null) are skipped.
    """
    return lake.find_decreasing_counts(read_table(spark, data_dir, "lake_videos"))


FALLING_COUNTS_SQL = """
SELECT video_id, ingestion_date_utc, count_name, max(cell) AS total,
    lag(ingestion_date_utc) OVER w AS previous_date, lag(max(cell)) OVER w AS previous_total
FROM lake_videos UNPIVOT (cell FOR count_name IN (view_count, like_count, comment_count))
WHERE video_id IS NOT NULL
GROUP BY video_id, ingestion_date_utc, count_name
WINDOW w AS (PARTITION BY video_id, count_name ORDER BY ingestion_date_utc)
QUALIFY total < previous_total
"""


def raw_lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw chart entries with the lake for each raw run date.

    Counts raw-only, lake-only, matching and mismatched keys. Entries are compared on view, like and
    comment counts, as a merge would store them. Right after a load, none are `only_raw` or mismatched.
    """
    return lake.reconcile_with_raw(
        *read_tables(spark, data_dir, "video_files", "lake_videos")
    )


RAW_LAKE_RECONCILE_SQL = f"""
WITH landed AS (
    SELECT video_id, region_code, ingestion_date_utc,
        [json_array(view_count, like_count, comment_count)::VARCHAR] AS raw_counts
    FROM {VIDEO_ITEMS_SQL}
    QUALIFY row_number() OVER (PARTITION BY video_id, region_code, ingestion_date_utc
        ORDER BY view_count DESC NULLS LAST, path, pos) = 1
), loaded AS (
    SELECT video_id, region_code, ingestion_date_utc,
        list(DISTINCT json_array(view_count, like_count, comment_count)::VARCHAR) AS lake_counts
    FROM lake_videos
    WHERE ingestion_date_utc IN (SELECT split_part(path, '/', 2) FROM video_files) GROUP BY ALL
)
SELECT ingestion_date_utc,
    count(*) FILTER (lake_counts IS NULL) AS only_raw,
    count(*) FILTER (raw_counts IS NULL) AS only_lake,
    count(*) FILTER (raw_counts = lake_counts) AS equal_keys,
    count(*) FILTER (raw_counts <> lake_counts) AS different_keys
FROM landed FULL JOIN loaded USING (video_id, region_code, ingestion_date_utc)
WHERE video_id IS NOT NULL GROUP BY ALL
"""


def lake_warehouse_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lake-only, warehouse-only, matching and mismatched keys per run date.

    The `subject` is `video_stats` or `comments`, and each key is counted once. Lake-only keys are
    not loaded yet; mismatched keys have changed in the lake since they were loaded.
    """
    return warehouse.reconcile(
        LayerReader(spark, data_dir, "lake"), LayerReader(spark, data_dir, "dw")
    )


def _reconcile_sql(
    subject: str, lake_table: str, join_keys: list[str], value_columns: str
) -> str:
    def versions_by_key_sql(table: str) -> str:
        return f"""(
            SELECT [{", ".join(join_keys)}] AS id, max(ingestion_date_utc) AS day,
                list_sort(list(DISTINCT json_array({value_columns})::VARCHAR)) AS versions
            FROM {table} WHERE {join_keys[0]} IS NOT NULL GROUP BY ALL)"""

    return f"""
        SELECT '{subject}' AS subject, coalesce(l.day, w.day) AS ingestion_date_utc,
            count(*) FILTER (w.day IS NULL) AS only_lake,
            count(*) FILTER (l.day IS NULL) AS only_warehouse,
            count(*) FILTER (l.versions = w.versions) AS equal_keys,
            count(*) FILTER (l.versions <> w.versions) AS different_keys
        FROM {versions_by_key_sql(lake_table)} l FULL JOIN {versions_by_key_sql(f"dw_{subject}")} w USING (id)
        GROUP BY ALL"""


LAKE_WAREHOUSE_RECONCILE_SQL = " UNION ALL ".join(
    [
        _reconcile_sql(
            "video_stats",
            "lake_videos",
            ["video_id", "region_code", "ingestion_date_utc"],
            "view_count, like_count, comment_count",
        ),
        _reconcile_sql(
            "comments",
            "lake_comments",
            ["comment_id"],
            "author_comment_original, like_count, total_replies_count",
        ),
    ]
)


def warehouse_stale_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale values in the append-only video dimension by comparing it with the lake.

    Returns one row per video and field (title, channel name, live status, audio language) whose
    value in the video's latest run differs from the warehouse value.
    """
    return warehouse.find_stale_videos(
        *read_tables(spark, data_dir, "dw_videos", "lake_videos")
    )


WAREHOUSE_STALE_VIDEOS_SQL = """
WITH latest AS (
    SELECT video_id, field_name, min(cell) AS lake_value, ingestion_date_utc AS lake_date
    FROM (FROM lake_videos
        QUALIFY ingestion_date_utc = max(ingestion_date_utc) OVER (PARTITION BY video_id))
    UNPIVOT (cell FOR field_name IN
        (video_title, channel_name, live_broadcast_content, default_audio_language))
    GROUP BY ALL
), kept AS (
    SELECT video_id, field_name, min(cell) AS warehouse_value
    FROM dw_videos UNPIVOT INCLUDE NULLS (cell FOR field_name IN
        (video_title, channel_name, live_broadcast_content, default_audio_language))
    GROUP BY ALL
)
SELECT * FROM kept JOIN latest USING (video_id, field_name)
WHERE warehouse_value IS DISTINCT FROM lake_value
"""


def warehouse_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned warehouse keys that reference a missing video, region or category.

    The warehouse has no foreign key constraints, and an inner join would silently drop these rows.
    Returns the row count per relationship and missing key value, including null.
    """
    return warehouse.find_orphaned_keys(LayerReader(spark, data_dir, "dw"))


WAREHOUSE_ORPHANS_SQL = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'stats_video' AS reference_name, video_id AS missing_value
    FROM dw_video_stats ANTI JOIN dw_videos USING (video_id)
    UNION ALL SELECT 'stats_region', region_code
    FROM dw_video_stats ANTI JOIN dw_regions USING (region_code)
    UNION ALL SELECT 'comment_video', video_id
    FROM dw_comments ANTI JOIN dw_videos USING (video_id)
    UNION ALL SELECT 'video_category', category_key::VARCHAR
    FROM dw_videos ANTI JOIN dw_categories USING (category_key)
    UNION ALL SELECT 'category_region', region_code
    FROM dw_categories ANTI JOIN dw_regions USING (region_code))
GROUP BY ALL
"""


def keyed_join_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the lake to the fact table with each join type and total the rows and views per chart.

    Comparing the results shows the fan-out from duplicate keys and the number of unmatched rows.
    `semi` and `anti` joins only filter the lake, so their `warehouse_views` is null.
    """
    tables = read_tables(spark, data_dir, "lake_videos", "dw_video_stats")
    return join_modes.join_mode_totals(*tables)


KEYED_JOIN_MODES_SQL = " UNION ALL ".join(f"""
    SELECT '{join_type}' AS join_mode, ingestion_date_utc, region_code, count(*) AS row_count,
        sum(l.view_count)::BIGINT AS lake_views,
        {"NULL" if join_type in ("semi", "anti") else "sum(w.view_count)"}::BIGINT AS warehouse_views
    FROM lake_videos l {join_type} JOIN dw_video_stats w
        USING (video_id, region_code, ingestion_date_utc)
    GROUP BY ALL""" for join_type in ("inner", "left", "right", "full", "semi", "anti"))
