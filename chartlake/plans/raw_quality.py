"""Data quality checks for the raw files."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.operators.sets import union_all
from chartlake.plans.sql_parts import (
    BATCH_FILES_SQL,
    parse_timestamp_sql,
    items_sql,
    whole_number_sql,
)
from chartlake.quality import drift, raw
from chartlake.scratch import scratch_folder
from chartlake.sources.datasets import FILE_TABLES, raw_files, read_table, read_tables
from chartlake.sources.documents import BATCH_KINDS, DECLARED_FIELDS
from chartlake.sources.snapshots import SnapshotTable


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every video and comment file and quarantine the invalid ones.

    Loads skip invalid files silently, so this audit reports them. A file's `status` is `ok`,
    `empty`, `blank`, `malformed` or `no_items` (valid JSON with an unexpected structure, such as an
    error response). Files with the last three statuses are copied to a quarantine table.
    """
    quarantine = SnapshotTable(scratch_folder(spark, "quarantine"))
    return raw.audit_files(
        raw_files(spark, data_dir, *BATCH_KINDS).batch_files(), quarantine
    )


RAW_FILE_AUDIT_SQL = rf"""
SELECT path, kind, run_date, region_code,
    CASE WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
        WHEN NOT json_valid(body) THEN 'malformed'
        WHEN items IS NULL THEN 'no_items'
        WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS status,
    coalesce(len(items), 0)::INT AS item_count,
    (timezone('UTC', landed_at)::DATE - run_date::DATE)::INT AS days_late
FROM {BATCH_FILES_SQL}
"""


def raw_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find video and comment items with missing required fields.

    Required fields are not enforced on read; missing values become null. Each row identifies an
    item by file and position and lists its missing or null fields.
    """
    files = raw_files(spark, data_dir, *BATCH_KINDS)
    return union_all(
        raw.find_missing_required_fields(files.files(kind), kind)
        for kind in BATCH_KINDS
    )


def _required_fields_sql(kind: str) -> str:
    fields = DECLARED_FIELDS[kind]
    required_paths = [field.path for field in fields.values() if field.required]
    return f"""
        SELECT path, pos::INT AS item_position, '{kind}' AS kind,
            item->>'$.{fields["id"].path}' AS item_id,
            string_agg(split_part(field, '.', -1), ',' ORDER BY split_part(field, '.', -1))
                AS missing_fields
        FROM (SELECT *, unnest({required_paths}) AS field FROM {items_sql(FILE_TABLES[kind])})
        WHERE json_extract_string(item, '$.' || field) IS NULL
        GROUP BY ALL"""


RAW_REQUIRED_FIELDS_SQL = " UNION ALL ".join(
    _required_fields_sql(kind) for kind in BATCH_KINDS
)


def raw_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-null counts, category IDs and publication timestamps that fail to parse.

    Returns one row per file kind, field and raw value. A value that occurs in bulk from a given run
    onward indicates an upstream format change.
    """
    files = raw_files(spark, data_dir, *BATCH_KINDS)
    return union_all(
        raw.find_unparseable_values(files.files(kind), kind) for kind in BATCH_KINDS
    )


RAW_UNREADABLE_VALUES_SQL = f"""
WITH cells AS (
    SELECT kind, run_date, split_part(field, '.', -1) AS field_name,
        json_extract_string(item, '$.' || field) AS raw_value
    FROM (
        SELECT 'videos' AS kind, run_date, item, unnest([
            'snippet.categoryId', 'snippet.publishedAt',
            'statistics.viewCount', 'statistics.likeCount', 'statistics.commentCount']) AS field
        FROM {items_sql("video_files")}
        UNION ALL
        SELECT 'comments', run_date, item, 'snippet.topLevelComment.snippet.publishedAt'
        FROM {items_sql("comment_files")})
)
SELECT kind, field_name, raw_value, count(*) AS item_count,
    min(run_date) AS first_date, max(run_date) AS last_date
FROM cells
WHERE raw_value IS NOT NULL AND CASE field_name
    WHEN 'publishedAt' THEN {parse_timestamp_sql("raw_value")} IS NULL
    WHEN 'categoryId' THEN {whole_number_sql("raw_value", "INT")} IS NULL
    ELSE {whole_number_sql("raw_value")} IS NULL END
GROUP BY ALL
"""


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing observed video fields with their first and last seen dates.

    Fields outside the schema are ignored on read. A row with `declared` false marks data that the
    lake does not ingest; a declared field with an old `last_date` has been removed upstream.
    """
    return drift.detect_schema_drift(read_table(spark, data_dir, "video_files"))


RAW_SCHEMA_DRIFT_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT path, pos, run_date, NULL::VARCHAR AS field_path, item AS node
    FROM {items_sql("video_files")}
    UNION ALL
    SELECT path, pos, run_date, concat_ws('.', field_path, unnest(json_keys(node))),
        unnest(json_extract(node, '$.*'))
    FROM nodes
    WHERE json_type(node) = 'OBJECT' AND field_path IS DISTINCT FROM 'contentDetails.contentRating'
)
SELECT field_path,
    field_path IN {[field.path for field in DECLARED_FIELDS["videos"].values()]} AS declared,
    count(DISTINCT (path, pos)) AS item_count,
    min(run_date) AS first_date, max(run_date) AS last_date
FROM nodes
WHERE json_type(node) <> 'NULL'
    AND (json_type(node) <> 'OBJECT' OR field_path = 'contentDetails.contentRating')
GROUP BY field_path
"""


def comment_fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charted videos whose comments were not ingested.

    Returns one row per run, region and video that reports comments but has none in its batch. If
    `landed_elsewhere` is true, another region's fetch covered the video and no data is missing.
    """
    return raw.comment_fetch_gaps(
        *read_tables(spark, data_dir, "video_files", "comment_files")
    )


COMMENT_FETCH_GAPS_SQL = f"""
WITH charted AS (
    SELECT run_date, region_code, item->>'id' AS video_id,
        max({whole_number_sql("item->>'$.statistics.commentCount'")}) AS comment_count
    FROM {items_sql("video_files")} GROUP BY ALL
), landed AS (
    SELECT run_date, region_code, item->>'$.snippet.videoId' AS video_id
    FROM {items_sql("comment_files")}
)
SELECT *, EXISTS (FROM landed l WHERE l.run_date = c.run_date AND l.video_id = c.video_id)
    AS landed_elsewhere
FROM charted c ANTI JOIN landed USING (run_date, region_code, video_id)
WHERE video_id IS NOT NULL AND comment_count > 0
"""


def repeated_comment_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of duplicate comment fetches in each run.

    Each file containing comments for a video counts as one fetch. `most_per_video` is the highest
    number of fetches for any single video.
    """
    return raw.count_duplicate_comment_fetches(
        read_table(spark, data_dir, "comment_files")
    )


REPEATED_COMMENT_FETCHES_SQL = f"""
WITH fetches AS (
    SELECT DISTINCT run_date, path, item->>'$.snippet.videoId' AS video_id
    FROM {items_sql("comment_files")}
)
SELECT run_date, count(*) AS fetch_count, count(DISTINCT video_id) AS video_count,
    max(turn) AS most_per_video, count(*) FILTER (turn > 1) / count(*) AS repeat_share
FROM (SELECT *, row_number() OVER (PARTITION BY run_date, video_id) AS turn FROM fetches)
WHERE video_id IS NOT NULL GROUP BY run_date
"""
