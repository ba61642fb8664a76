"""Maintenance plans that modify stored data, run against copies of the data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType

from chartlake.concurrency import run_concurrently
from chartlake.functions.paths import run_date_folder
from chartlake.jobs.backfilling import SOURCE_PATH, backfill_videos
from chartlake.jobs.deduplication import deduplicate
from chartlake.jobs.retention import expire_comments
from chartlake.operators.sets import union_all
from chartlake.plans.sql_parts import items_sql, whole_number_sql
from chartlake.plans.trials import create_lake_copy, create_warehouse_branch
from chartlake.scratch import scratch_folder
from chartlake.sources.datasets import LayerReader, raw_files, read_table, read_tables
from chartlake.sources.documents import Field, with_batch_columns
from chartlake.sources.stores import Stores
from chartlake.tables import (
    CHART_ENTRY_KEY,
    INGESTION_TIME,
    INGESTION_DATE,
    COMMENT_TEXT,
    WAREHOUSE_KEYS,
    WAREHOUSE_TABLES,
)

RETENTION_CUT_OFF = "2026-03-11"

BACKFILLED_FIELDS = {
    "description": Field("snippet.description"),
    "tags": Field("snippet.tags", ArrayType(StringType())),
    "embeddable": Field("status.embeddable", BooleanType()),
}


def comment_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what is retained and deleted when comments last seen before 2026-03-11 expire.

    Returns one row per layer and run date. Counts refer to files in the raw store and to comments
    in the lake and the warehouse. `kept_length` is the total number of characters retained.
    """
    stores = Stores.under(scratch_folder(spark, "retention"))
    files_df = read_table(spark, data_dir, "comment_files").withColumn(
        "kind", F.lit("comments")
    )
    run_concurrently(
        spark,
        lambda: stores.raw.batches.write(with_batch_columns(files_df), "error"),
        lambda: LayerReader(spark, data_dir, "lake").restore(stores.lake, "comments"),
        lambda: LayerReader(spark, data_dir, "dw").restore(
            stores.warehouse, "comments"
        ),
    )
    expire_comments(stores, RETENTION_CUT_OFF)
    before_df = _union_layers(
        files_df, *read_tables(spark, data_dir, "lake_comments", "dw_comments")
    )
    after_df = _union_layers(
        stores.raw.files("comments"),
        stores.lake.read("comments"),
        stores.warehouse.read("comments"),
    )
    return (
        union_all([before_df.drop("text"), after_df.withColumn("kept", F.lit(True))])
        .groupBy("layer", "run_date")
        .agg(
            F.count("kept").alias("kept_count"),
            (F.count_if(F.isnull("kept")) - F.count("kept")).alias("deleted_count"),
            F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("kept_length"),
        )
    )


def _union_layers(
    files_df: DataFrame, lake_df: DataFrame, warehouse_df: DataFrame
) -> DataFrame:
    return (
        files_df.select(F.lit("raw"), run_date_folder(F.col("path")), "body")
        .union(lake_df.select(F.lit("lake"), INGESTION_DATE, COMMENT_TEXT))
        .union(warehouse_df.select(F.lit("warehouse"), INGESTION_DATE, COMMENT_TEXT))
        .toDF("layer", "run_date", "text")
    )


COMMENT_RETENTION_SQL = f"""
WITH held AS (
    SELECT 'raw' AS layer, split_part(path, '/', 2) AS run_date, NULL AS id, body AS text
    FROM comment_files
    UNION ALL SELECT 'lake', {INGESTION_DATE}, comment_id, {COMMENT_TEXT} FROM lake_comments
    UNION ALL SELECT 'warehouse', {INGESTION_DATE}, comment_id, {COMMENT_TEXT} FROM dw_comments
), seen AS (
    SELECT run_date, id FROM held
    UNION ALL SELECT run_date, item->>'$.snippet.topLevelComment.id'
    FROM {items_sql("comment_files")}
), judged AS (
    SELECT *, run_date >= '{RETENTION_CUT_OFF}' OR EXISTS (
        FROM seen WHERE seen.id = held.id AND seen.run_date >= '{RETENTION_CUT_OFF}') AS kept
    FROM held
)
SELECT layer, run_date, count(*) FILTER (kept) AS kept_count,
    count(*) FILTER (NOT kept) AS deleted_count,
    coalesce(sum(length(text)) FILTER (kept), 0)::BIGINT AS kept_length
FROM judged GROUP BY ALL
"""


def lake_field_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lake's videos with the description, tags and embeddable flag dropped on load.

    Returns one row per stored row, with the raw file used to backfill it. Tags are stored as an
    array and returned as a comma-separated string.
    """
    lake = create_lake_copy(spark, data_dir, "videos")
    backfill_videos(raw_files(spark, data_dir), lake, BACKFILLED_FIELDS)
    backfilled_df = lake.read("videos").withColumn("tags", F.array_join("tags", ","))
    return backfilled_df.select(
        *CHART_ENTRY_KEY, "view_count", *BACKFILLED_FIELDS, SOURCE_PATH
    )


LAKE_FIELD_BACKFILL_SQL = f"""
WITH chosen AS (
    SELECT item->>'id' AS video_id, region_code, run_date AS {INGESTION_DATE}, item, path
    FROM {items_sql("video_files")}
    QUALIFY row_number() OVER (PARTITION BY video_id, region_code, run_date
        ORDER BY {whole_number_sql("item->>'$.statistics.viewCount'")} DESC, path, pos) = 1
)
SELECT video_id, region_code, {INGESTION_DATE}, view_count,
    if(json_type(item, '$.snippet.description') = 'VARCHAR', item->>'$.snippet.description', NULL)
        AS description,
    if(json_type(item, '$.snippet.tags') = 'ARRAY'
            AND list_has_all(['VARCHAR', 'NULL'], json_type(item, '$.snippet.tags[*]')),
        coalesce(array_to_string(item->>'$.snippet.tags[*]', ','), ''), NULL) AS tags,
    if(json_type(item, '$.status.embeddable') = 'BOOLEAN',
        (item->>'$.status.embeddable') = 'true', NULL) AS embeddable,
    path AS source_path
FROM lake_videos LEFT JOIN chosen USING (video_id, region_code, {INGESTION_DATE})
"""


def warehouse_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate and null-key rows from the warehouse and report the counts per table.

    `copies` are exact duplicates of the retained row; `conflicts` share its key but differ in value.
    `repointed` counts videos remapped from a removed category row to the retained one.
    """
    return deduplicate(
        create_warehouse_branch(spark, data_dir), scratch_folder(spark, "quarantine")
    )


def _ranked_sql(name: str) -> str:
    key_columns = WAREHOUSE_KEYS[name]
    columns = WAREHOUSE_TABLES[name].columns
    sort_columns = [
        *(column for column in (INGESTION_DATE, INGESTION_TIME) if column in columns),
        *columns,
    ]
    return f"""(
        SELECT *, {" AND ".join(f"{key} IS NOT NULL" for key in key_columns)} AS keyed,
            keyed AND row_number() OVER best = 1 AS kept,
            t IS NOT DISTINCT FROM first(t) OVER best AS same
        FROM dw_{name} t
        WINDOW best AS (PARTITION BY {", ".join(key_columns)} ORDER BY {", ".join(sort_columns)}))"""


def _dedup_summary_sql(name: str) -> str:
    removed_keys_sql = (
        f"SELECT category_key FROM {_ranked_sql('categories')} WHERE NOT kept"
    )
    remap_condition = (
        f"category_key IN ({removed_keys_sql})" if name == "videos" else "false"
    )
    likes_expr = (
        "like_count"
        if "like_count" in WAREHOUSE_TABLES[name].columns
        else "NULL::BIGINT"
    )
    return f"""
        SELECT '{name}' AS table_name, count(*) AS rows_before,
            count(*) FILTER (NOT keyed) AS null_keys,
            count(*) FILTER (keyed AND NOT kept AND same) AS copies,
            count(*) FILTER (keyed AND NOT same) AS conflicts, count(*) FILTER (kept) AS rows_after,
            count(*) FILTER (kept AND {remap_condition}) AS repointed,
            (sum({likes_expr}) FILTER (kept))::BIGINT AS like_sum
        FROM {_ranked_sql(name)}"""


WAREHOUSE_DEDUPLICATE_SQL = " UNION ALL ".join(
    map(_dedup_summary_sql, WAREHOUSE_TABLES)
)
