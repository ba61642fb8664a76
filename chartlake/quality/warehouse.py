"""Warehouse integrity checks and reconciliation against the lake."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.nested import named_struct
from chartlake.operators.sets import union_all
from chartlake.quality.compare import compare_tables
from chartlake.sources.lake import TableReader
from chartlake.tables import (
    CHART_ENTRY_KEY,
    COUNT_COLUMNS,
    INGESTION_DATE,
    COMMENT_TEXT,
)

# Foreign key name -> (referencing table, referenced table, join column).
_FOREIGN_KEYS = {
    "stats_video": ("video_stats", "videos", "video_id"),
    "stats_region": ("video_stats", "regions", "region_code"),
    "comment_video": ("comments", "videos", "video_id"),
    "video_category": ("videos", "categories", "category_key"),
    "category_region": ("categories", "regions", "region_code"),
}

_MUTABLE_VIDEO_COLUMNS = (
    "video_title",
    "channel_name",
    "live_broadcast_content",
    "default_audio_language",
)


def reconcile(lake: TableReader, warehouse: TableReader) -> DataFrame:
    """Count unmatched, equal and differing video stats and comments per run date."""
    stats = compare_tables(
        {"lake": lake.read("videos"), "warehouse": warehouse.read("video_stats")},
        CHART_ENTRY_KEY,
        COUNT_COLUMNS,
    )
    comments = compare_tables(
        {"lake": lake.read("comments"), "warehouse": warehouse.read("comments")},
        ["comment_id"],
        [COMMENT_TEXT, "like_count", "total_replies_count"],
    )
    return stats.select(F.lit("video_stats").alias("subject"), "*").union(
        comments.select(F.lit("comments"), "*")
    )


def find_stale_videos(dimension: DataFrame, lake_videos: DataFrame) -> DataFrame:
    """Find video dimension fields whose first-seen value differs from the lake's latest run."""

    def min_in_latest_run(name: str) -> Column:
        return F.min(F.struct("age", F.isnull(name), name))[name].alias(name)

    min_values = F.struct(*(F.min(name).alias(name) for name in _MUTABLE_VIDEO_COLUMNS))
    stored = dimension.groupBy("video_id").agg(min_values.alias("stored"))
    latest = (
        lake_videos.withColumn("age", -F.unix_date(F.col(INGESTION_DATE).cast("date")))
        .groupBy("video_id")
        .agg(
            F.struct(*map(min_in_latest_run, _MUTABLE_VIDEO_COLUMNS)).alias("seen"),
            F.max(INGESTION_DATE).alias("lake_date"),
        )
    )
    fields = (
        named_struct(
            field_name=F.lit(name),
            warehouse_value=F.col("stored")[name],
            lake_value=F.col("seen")[name],
        )
        for name in _MUTABLE_VIDEO_COLUMNS
    )
    lake_value = F.col("lake_value")
    return (
        stored.join(latest, "video_id")
        .select("video_id", F.inline(F.array(*fields)), "lake_date")
        .filter(
            lake_value.isNotNull() & ~lake_value.eqNullSafe(F.col("warehouse_value"))
        )
    )


def find_orphaned_keys(warehouse: TableReader) -> DataFrame:
    """Return foreign keys that reference a missing video, region or category, with row counts."""

    def select_keys(
        fk_name: str, table: str, column: str, is_reference: bool
    ) -> DataFrame:
        return warehouse.read(table).selectExpr(
            f"'{fk_name}' AS reference_name",
            f"string({column}) AS missing_value",
            f"{is_reference} AS is_use",
        )

    child_keys = [
        select_keys(fk_name, table, column, True)
        for fk_name, (table, _, column) in _FOREIGN_KEYS.items()
    ]
    parent_keys = [
        select_keys(fk_name, table, column, False)
        for fk_name, (_, table, column) in _FOREIGN_KEYS.items()
    ]
    return (
        union_all(child_keys + parent_keys)
        .filter("is_use OR missing_value IS NOT NULL")
        .groupBy("reference_name", "missing_value")
        .agg(F.count("*").alias("row_count"), F.bool_and("is_use").alias("is_missing"))
        .filter("is_missing")
        .drop("is_missing")
    )
