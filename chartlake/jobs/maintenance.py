"""Backfill warehouse gaps caused by the one-time category load and insert-only video loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.jobs.flatten import flatten_categories
from chartlake.jobs.gold import append_categories, with_category_key
from chartlake.operators.joins import lookup, find_missing_rows
from chartlake.operators.ranking import first_row_per_group
from chartlake.scratch import materialize
from chartlake.sources.warehouse import Warehouse
from chartlake.tables import CATEGORY_NATURAL_KEY, INGESTION_DATE


def append_missing_categories(category_files: DataFrame, warehouse: Warehouse) -> int:
    """Append the categories that the warehouse lacks, with keys above all stored ones."""
    existing_df = warehouse.read("categories")
    source_df = flatten_categories(category_files).dropna(subset=["category_id"])
    missing_df = find_missing_rows(
        first_row_per_group(source_df, CATEGORY_NATURAL_KEY, ["path", "position"]),
        existing_df,
        CATEGORY_NATURAL_KEY,
    )
    (max_key,) = existing_df.select(F.greatest(F.max("category_key"), F.lit(0))).first()
    return append_categories(missing_df, warehouse, max_key)


def find_category_keys(
    video_dim: DataFrame, categories: DataFrame, lake_videos: DataFrame
) -> DataFrame:
    """Resolve each video's null or orphaned category key from its earliest matching chart entry."""
    invalid_videos = (
        find_missing_rows(
            video_dim.select("video_id", "category_key"), categories, ["category_key"]
        )
        .select("video_id")
        .dropna()
        .distinct()
    )
    chart_entries = lake_videos.select(
        "video_id", INGESTION_DATE, *CATEGORY_NATURAL_KEY
    )
    candidates = with_category_key(
        lookup(chart_entries, invalid_videos, ["video_id"], "semi"), categories
    )
    earliest_matches = first_row_per_group(
        candidates.dropna(subset=["category_key"]),
        ["video_id"],
        [INGESTION_DATE, "region_code", "category_key"],
    )
    return invalid_videos.join(earliest_matches, "video_id", "left").select(
        "video_id",
        "category_key",
        F.col(INGESTION_DATE).alias("source_date"),
        F.col("region_code").alias("source_region"),
    )


def repair_category_keys(lake_videos: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update the video dimension with the resolved category keys and return a repair report.

    Only null and orphaned keys are updated, even if another row of the same video has a valid key.
    """
    video_dim = warehouse.read("videos")
    categories = warehouse.read("categories")
    report = materialize(find_category_keys(video_dim, categories, lake_videos))
    valid_keys = categories.select(
        "category_key", F.col("category_key").alias("valid_key")
    )
    resolved_keys = report.select("video_id", F.col("category_key").alias("found_key"))
    candidates = lookup(
        lookup(video_dim, valid_keys, ["category_key"]), resolved_keys, ["video_id"]
    )
    repaired_key = F.coalesce("valid_key", "found_key", "category_key")
    warehouse.write(
        "videos", candidates.withColumn("category_key", repaired_key), "overwrite"
    )
    return report
