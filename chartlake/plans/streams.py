"""Streaming plans that process all available input in the data directory and then stop."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.plans.gold import GOLD_VIDEO_STATS_LOAD_SQL
from chartlake.plans.silver import FLATTEN_COMMENTS_SQL, VIDEO_ITEMS_SQL
from chartlake.plans.sql_parts import BATCH_FILES_SQL, parse_timestamp_sql, items_sql
from chartlake.plans.trials import RUN_TIME_OF_DAY, create_warehouse_branch
from chartlake.scratch import scratch_folder
from chartlake.sources.datasets import is_installation_root, read_table, stream_table
from chartlake.sources.storage import Location
from chartlake.sources.stores import Stores
from chartlake.streaming.ledgers import ChartCommentMatches, HourlyComments
from chartlake.streaming.loads import CommentUpsertSink, VideoUpsertSink, VideoStatsSink
from chartlake.streaming.monitors import LandingMonitor, VideoTracker
from chartlake.streaming.runner import StreamJob


def _run_available_now(job: StreamJob) -> None:
    job.catch_up(scratch_folder(job.rows.sparkSession, "stream-checkpoint"))


def _read_file_streams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        stream_table(spark, data_dir, name) for name in ("video_files", "comment_files")
    ]


def stream_videos_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed chart pages into a video table, keeping the most recently landed record.

    Returns one row per video, region and run date, with its source file. The stream starts from
    an empty table, and items without an id are dropped.
    """
    sink = VideoUpsertSink(scratch_folder(spark, "videos"))
    _run_available_now(
        sink.follow(stream_table(spark, data_dir, "video_files"), RUN_TIME_OF_DAY)
    )
    return sink.read()


STREAM_VIDEOS_UPSERT_SQL = f"""
SELECT * EXCLUDE (path, landed_at, pos), path AS source_path, landed_at
FROM {VIDEO_ITEMS_SQL} WHERE video_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id, region_code, ingestion_date_utc
    ORDER BY landed_at DESC, path DESC, pos DESC) = 1
"""


def stream_comments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed comments into the lake without letting late files overwrite newer data.

    Unlike the batch load, which is last-write-wins, this keeps the record with the latest run
    date. The result is therefore independent of file arrival order.
    """
    sink = CommentUpsertSink(scratch_folder(spark, "comments"))
    sink.start_from(read_table(spark, data_dir, "lake_comments"))
    _run_available_now(
        sink.follow(stream_table(spark, data_dir, "comment_files"), RUN_TIME_OF_DAY)
    )
    return sink.read()


STREAM_COMMENTS_UPSERT_SQL = f"""
SELECT * EXCLUDE (incoming) FROM (
    SELECT *, true AS incoming FROM ({FLATTEN_COMMENTS_SQL})
    UNION ALL SELECT *, false FROM lake_comments)
WHERE comment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY comment_id ORDER BY ingestion_date_utc DESC, incoming DESC) = 1
"""


def stream_gold_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream video statistics from the lake into the fact table and return the appended rows.

    Keys that existed before the stream started are skipped. For other keys, each distinct row is
    appended exactly once, even if it is redelivered.
    """
    warehouse = create_warehouse_branch(spark, data_dir, "video_stats")
    sink = VideoStatsSink(scratch_folder(spark, "settled-keys"), warehouse)
    _run_available_now(sink.follow(stream_table(spark, data_dir, "lake_videos")))
    return warehouse.gained("video_stats")


STREAM_GOLD_STATS_SQL = f"""
SELECT DISTINCT * FROM ({GOLD_VIDEO_STATS_LOAD_SQL}) WHERE video_id IS NOT NULL
"""


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, items, invalid files and late files per hour and region as they land.

    This exposes problems while a fetch is still running. Files are grouped by UTC landing hour,
    and a file is late if it lands after its run date.
    """
    monitor = LandingMonitor(scratch_folder(spark, "landings"))
    _run_available_now(monitor.follow(*_read_file_streams(spark, data_dir)))
    return monitor.read()


STREAM_LANDING_MONITOR_SQL = f"""
SELECT kind, region_code,
    timezone('UTC', date_trunc('hour', timezone('UTC', landed_at))) AS hour_start,
    count(*) AS file_count, coalesce(sum(len(items)), 0)::BIGINT AS item_count,
    count(*) - count(items) AS unusable_files,
    count(*) FILTER (timezone('UTC', landed_at)::DATE > run_date::DATE) AS late_files
FROM {BATCH_FILES_SQL} GROUP BY ALL
"""


def stream_comments_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct comments per video and publication hour.

    Comments are deduplicated across regions and runs. Late-arriving comments count towards their
    publication hour, even months later.
    """
    hourly_comments = HourlyComments(scratch_folder(spark, "hourly"))
    _run_available_now(
        hourly_comments.follow(stream_table(spark, data_dir, "comment_files"))
    )
    return hourly_comments.read()


STREAM_COMMENTS_HOURLY_SQL = f"""
SELECT video_id, timezone('UTC', date_trunc('hour', published)) AS hour_start,
    count(DISTINCT id) AS comment_count
FROM (
    SELECT item->>'$.snippet.videoId' AS video_id, item->>'$.snippet.topLevelComment.id' AS id,
        {parse_timestamp_sql("item->>'$.snippet.topLevelComment.snippet.publishedAt'")} AS published
    FROM {items_sql("comment_files")})
WHERE video_id IS NOT NULL AND id IS NOT NULL AND published IS NOT NULL GROUP BY ALL
"""


def stream_video_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running summary of each video's chart history.

    Returns one row per video with its first and last chart dates, run and region counts, peak
    view count, and the date it first appeared on the global chart.
    """
    tracker = VideoTracker(scratch_folder(spark, "careers"))
    data_location = Location(spark, data_dir)
    if is_installation_root(data_location):
        _run_available_now(
            tracker.follow_table(Stores.under(data_location).lake.table("videos"))
        )
    else:
        _run_available_now(tracker.follow(stream_table(spark, data_dir, "lake_videos")))
    return tracker.read()


STREAM_VIDEO_TRACKER_SQL = """
SELECT video_id, min(ingestion_date_utc) AS first_date, max(ingestion_date_utc) AS last_date,
    count(DISTINCT ingestion_date_utc)::INT AS run_count,
    count(DISTINCT region_code)::INT AS region_count, max(view_count) AS peak_views,
    first(ingestion_date_utc ORDER BY view_count DESC, ingestion_date_utc)
        FILTER (view_count IS NOT NULL) AS peak_date,
    min(ingestion_date_utc) FILTER (region_code = 'GL') AS global_date
FROM lake_videos WHERE video_id IS NOT NULL GROUP BY video_id
"""


def stream_chart_comment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join charted videos to comment files that landed up to an hour after the chart page.

    Returns one row per chart page, video and comment file from the same run and region. A null
    `comment_path` means that no comments for the video arrived within that window.
    """
    matches = ChartCommentMatches(scratch_folder(spark, "matches"))
    _run_available_now(matches.follow(*_read_file_streams(spark, data_dir)))
    return matches.read()


def _mentions_sql(table: str, video_id_path: str) -> str:
    return f"""(
        SELECT DISTINCT path, landed_at, run_date, region_code, item->>'{video_id_path}' AS video_id
        FROM {items_sql(table)})"""


STREAM_CHART_COMMENT_MATCH_SQL = f"""
SELECT r.path AS video_path, r.video_id, a.path AS comment_path,
    (epoch_us(a.landed_at) - epoch_us(r.landed_at)) // 1000000 AS delay_seconds
FROM {_mentions_sql("video_files", "$.id")} r
LEFT JOIN {_mentions_sql("comment_files", "$.snippet.videoId")} a
    ON a.run_date = r.run_date AND a.region_code = r.region_code AND a.video_id = r.video_id
        AND a.landed_at BETWEEN r.landed_at AND r.landed_at + INTERVAL 60 MINUTE
WHERE r.video_id IS NOT NULL
"""
