"""Plans that flatten raw files and load the lake (silver layer)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.concurrency import map_concurrently
from chartlake.jobs import silver
from chartlake.jobs.flatten import video_rows
from chartlake.operators.sets import union_all
from chartlake.plans.sql_parts import (
    NEWEST_LIST_SQL,
    RUN_DATES_SQL,
    parse_timestamp_sql,
    items_sql,
    whole_number_sql,
)
from chartlake.plans.trials import (
    LAKE_ID_COLUMNS,
    RUN_TIME_OF_DAY,
    create_lake_copy,
    summarise_tables,
)
from chartlake.quality.raw import summarise_parsed_durations
from chartlake.scratch import scratch_folder
from chartlake.sources.datasets import raw_files, read_table, read_tables
from chartlake.sources.lake import Lake
from chartlake.sources.snapshots import TableExistsError
from chartlake.tables import INGESTION_DATE, LAKE_VIDEOS


def parse_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct duration string in the raw videos into seconds.

    The item count per string shows how many videos get a duration of 0 because the value is
    missing or uses weeks, months or fractions.
    """
    return summarise_parsed_durations(read_table(spark, data_dir, "video_files"))


_SECONDS_SQL = r"""(
    86400::BIGINT * coalesce(TRY_CAST(regexp_extract(upper(duration), '(\d+)D', 1) AS INT), 0)
    + 3600::BIGINT * coalesce(TRY_CAST(regexp_extract(upper(duration), 'T(\d+)H', 1) AS INT), 0)
    + 60::BIGINT
        * coalesce(TRY_CAST(regexp_extract(upper(duration), 'T(\d+H)?(\d+)M', 2) AS INT), 0)
    + coalesce(TRY_CAST(regexp_extract(upper(duration), 'T(\d+H)?(\d+M)?(\d+)S', 3) AS INT), 0))"""

PARSE_DURATIONS_SQL = f"""
SELECT duration, {_SECONDS_SQL} AS seconds, count(*) AS item_count
FROM (SELECT item->>'$.contentDetails.duration' AS duration FROM {items_sql("video_files")})
GROUP BY duration
"""


def flatten_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw chart pages into one typed row per item.

    No merge is applied, so duplicates and items without an id are retained. Region and run date
    are derived from the file path, and timestamps are converted to UTC.
    """
    return LAKE_VIDEOS.conform(
        video_rows(read_table(spark, data_dir, "video_files"), RUN_TIME_OF_DAY)
    )


VIDEO_ITEMS_SQL = f"""(
    SELECT item->>'id' AS video_id, item->>'$.snippet.categoryId' AS category_id,
        published::DATE AS published_date_utc,
        strftime(published, '%H:%M:%S') AS published_time_utc,
        item->>'$.snippet.channelId' AS channel_id, item->>'$.snippet.title' AS video_title,
        item->>'$.snippet.channelTitle' AS channel_name,
        item->>'$.snippet.defaultLanguage' AS default_language,
        item->>'$.snippet.liveBroadcastContent' AS live_broadcast_content,
        item->>'$.snippet.defaultAudioLanguage' AS default_audio_language,
        item->>'$.contentDetails.definition' AS content_definition,
        (item->>'$.status.madeForKids')::BOOLEAN AS content_made_for_kids,
        {whole_number_sql("item->>'$.statistics.viewCount'")} AS view_count,
        {whole_number_sql("item->>'$.statistics.likeCount'")} AS like_count,
        {whole_number_sql("item->>'$.statistics.commentCount'")} AS comment_count,
        (item->>'$.paidProductPlacementDetails.hasPaidProductPlacement')::BOOLEAN
            AS paid_product_placement,
        json_keys(item, '$.contentDetails.contentRating')[1] AS rating_type,
        json_extract_string(item, '$.contentDetails.contentRating.*')[1] AS rating_value,
        region_code, {_SECONDS_SQL} AS content_duration_seconds,
        run_date AS ingestion_date_utc, '{RUN_TIME_OF_DAY}' AS ingestion_time_utc, path, landed_at, pos
    FROM (
        SELECT *, item->>'$.contentDetails.duration' AS duration,
            {parse_timestamp_sql("item->>'$.snippet.publishedAt'")} AS published
        FROM {items_sql("video_files")}))"""

FLATTEN_VIDEOS_SQL = f"SELECT * EXCLUDE (path, landed_at, pos) FROM {VIDEO_ITEMS_SQL}"


def flatten_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw comments into typed rows, deduplicated by comment id and run date.

    A comment is fetched once for every region that charts its video, at slightly different times,
    so the duplicate with the most likes is assumed to be the latest and is kept.
    """
    return silver.comments_per_run(
        read_table(spark, data_dir, "comment_files"), RUN_TIME_OF_DAY
    )


FLATTEN_COMMENTS_SQL = f"""
SELECT item->>'$.snippet.topLevelComment.id' AS comment_id,
    regexp_replace(detail->>'authorDisplayName', '^@', '') AS author_display_name,
    detail->>'channelId' AS content_channel_id, detail->>'textOriginal' AS author_comment_original,
    published::DATE AS published_date_utc, strftime(published, '%H:%M:%S') AS published_time_utc,
    (detail->>'likeCount')::INT AS like_count,
    (item->>'$.snippet.totalReplyCount')::INT AS total_replies_count,
    item->>'$.snippet.videoId' AS video_id,
    run_date AS ingestion_date_utc, '{RUN_TIME_OF_DAY}' AS ingestion_time_utc
FROM (
    SELECT *, json_extract(item, '$.snippet.topLevelComment.snippet') AS detail,
        {parse_timestamp_sql("detail->>'publishedAt'")} AS published
    FROM {items_sql("comment_files")})
QUALIFY row_number() OVER (
    PARTITION BY run_date, comment_id ORDER BY like_count DESC NULLS LAST, path, pos) = 1
"""


def silver_regions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's region table after an initial load and after an incremental load.

    The `scenario` column identifies each result. Only the initial load adds the global chart row.
    An existing table keeps its rows and names because historical charts still reference them.
    """
    raw = raw_files(spark, data_dir, "regions")

    def run_scenario(scenario: str) -> DataFrame:
        if scenario == "created":
            lake = Lake(scratch_folder(spark, "lake"))
        else:
            lake = create_lake_copy(spark, data_dir, "regions")
        silver.load_regions(raw, lake)
        return lake.read("regions").select(F.lit(scenario).alias("scenario"), "*")

    return union_all(map_concurrently(spark, run_scenario, ("created", "appended")))


_LISTED_REGIONS_SQL = f"""(
    SELECT item->>'$.snippet.gl' AS region_code, item->>'$.snippet.name' AS region_name
    FROM {items_sql(NEWEST_LIST_SQL)})"""

SILVER_REGIONS_LOAD_SQL = f"""
SELECT 'created' AS scenario, * FROM {_LISTED_REGIONS_SQL}
UNION ALL SELECT 'created', 'GL', 'Global'
UNION ALL SELECT 'appended', * FROM lake_regions
UNION ALL SELECT 'appended', * FROM {_LISTED_REGIONS_SQL} ANTI JOIN lake_regions USING (region_code)
"""


def silver_categories_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the lake's category table from all category files and return it.

    Categories differ by region, so there is one row per item in each region's file. Rows with a
    non-numeric id are retained with the id set to null.
    """
    lake = Lake(scratch_folder(spark, "lake"))
    silver.load_categories(raw_files(spark, data_dir, "categories"), lake)
    return lake.read("categories")


CATEGORY_ITEMS_SQL = f"""(
    SELECT {whole_number_sql("item->>'id'", "INT")} AS category_id,
        item->>'$.snippet.title' AS category_title,
        split_part(region_code, '.', 1) AS region_code, path, pos
    FROM {items_sql("category_files")})"""

SILVER_CATEGORIES_LOAD_SQL = f"SELECT * EXCLUDE (path, pos) FROM {CATEGORY_ITEMS_SQL}"


def silver_videos_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all raw chart pages into the lake's video table and return it.

    The merge key is video, region and run date, so refetching a run updates only its own rows.
    Matched rows are overwritten with all incoming values, including nulls.
    """
    lake = create_lake_copy(spark, data_dir, "videos")
    silver.load_videos(
        raw_files(spark, data_dir, "videos"), lake, clock=RUN_TIME_OF_DAY
    )
    return lake.read("videos")


SILVER_VIDEOS_UPSERT_SQL = f"""
WITH incoming AS (
    SELECT * EXCLUDE (path, landed_at, pos) FROM {VIDEO_ITEMS_SQL}
    QUALIFY video_id IS NULL OR row_number() OVER (
        PARTITION BY video_id, region_code, ingestion_date_utc
        ORDER BY view_count DESC NULLS LAST, path, pos) = 1
)
SELECT * FROM lake_videos ANTI JOIN incoming USING (video_id, region_code, ingestion_date_utc)
UNION ALL
SELECT i.* FROM incoming i LEFT JOIN lake_videos USING (video_id, region_code, ingestion_date_utc)
"""


def silver_comments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all raw comments into the lake's comment table, oldest run first, and return it.

    The lake keeps one row per comment, with the like count, text and run date from the last merge
    that included it.
    """
    lake = create_lake_copy(spark, data_dir, "comments")
    silver.load_comments(
        raw_files(spark, data_dir, "comments"), lake, clock=RUN_TIME_OF_DAY
    )
    return lake.read("comments")


SILVER_COMMENTS_UPSERT_SQL = f"""
WITH incoming AS ({FLATTEN_COMMENTS_SQL})
SELECT * FROM lake_comments ANTI JOIN incoming USING (comment_id)
UNION ALL
SELECT * FROM incoming
QUALIFY comment_id IS NULL
    OR row_number() OVER (PARTITION BY comment_id ORDER BY ingestion_date_utc DESC) = 1
"""


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full lake load for every raw run date and summarise the four resulting tables.

    Returns one row per table, split by ingestion date for videos and comments. Only rows with a
    non-null id are counted, so rerunning the job gives the same totals.
    """
    raw = raw_files(spark, data_dir)
    lake = create_lake_copy(spark, data_dir)
    if run_dates := raw.run_dates():
        silver.load_lake(raw, lake, run_dates, RUN_TIME_OF_DAY)
    tables = {name: lake.read(name) for name in LAKE_ID_COLUMNS if lake.exists(name)}
    return summarise_tables(tables, LAKE_ID_COLUMNS, by_date=("videos", "comments"))


SILVER_LOAD_SQL = f"""
SELECT table_name, ingestion_date_utc, count(*) AS row_count, count(DISTINCT id) AS id_count,
    sum(likes)::BIGINT AS like_sum
FROM (
    SELECT 'videos' AS table_name, ingestion_date_utc, video_id AS id, like_count AS likes
    FROM ({SILVER_VIDEOS_UPSERT_SQL})
    UNION ALL SELECT 'comments', ingestion_date_utc, comment_id, like_count
    FROM ({SILVER_COMMENTS_UPSERT_SQL})
    UNION ALL SELECT 'regions', 'all', region_code, NULL FROM lake_regions
    UNION ALL SELECT 'regions', 'all', region_code, NULL
    FROM {_LISTED_REGIONS_SQL} ANTI JOIN lake_regions USING (region_code)
    WHERE EXISTS {RUN_DATES_SQL}
    UNION ALL SELECT 'categories', 'all', category_id::VARCHAR, NULL
    FROM {CATEGORY_ITEMS_SQL} WHERE EXISTS {RUN_DATES_SQL})
WHERE id IS NOT NULL
GROUP BY ALL
"""


def lake_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare write modes by writing the lake's comments to a table seeded from the warehouse.

    Each mode uses its own table. `append` keeps both sets of rows, `overwrite` only the incoming
    rows, and `ignore` and `errorifexists` only the existing rows. `errorifexists` is also flagged
    as `refused`. Returns row counts and total likes per mode and ingestion date.
    """
    existing_df, incoming_df = read_tables(
        spark, data_dir, "dw_comments", "lake_comments"
    )

    def write_with_mode(mode: str) -> DataFrame:
        lake = Lake(scratch_folder(spark, "lake"))
        lake.write("comments", existing_df, "errorifexists")
        write_rejected = False
        try:
            lake.write("comments", incoming_df, mode)
        except TableExistsError:
            write_rejected = True
        label_columns = {"write_mode": F.lit(mode), "refused": F.lit(write_rejected)}
        return lake.read("comments").withColumns(label_columns)

    results_df = union_all(
        map_concurrently(
            spark, write_with_mode, ("append", "overwrite", "ignore", "errorifexists")
        )
    )
    return results_df.groupBy("write_mode", INGESTION_DATE).agg(
        F.count("*").alias("row_count"),
        F.sum("like_count").alias("like_sum"),
        F.bool_or("refused").alias("refused"),
    )


LAKE_WRITE_MODES_SQL = """
SELECT write_mode, ingestion_date_utc, count(*) AS row_count, sum(like_count)::BIGINT AS like_sum,
    write_mode = 'errorifexists' AS refused
FROM (
    SELECT unnest(['append', 'ignore', 'errorifexists']) AS write_mode, * FROM dw_comments
    UNION ALL SELECT unnest(['append', 'overwrite']), * FROM lake_comments)
GROUP BY ALL
"""
