"""Flatten raw files into typed lake rows. No transform shuffles, so all of them work on streams.

Video and comment rows carry their source file's `path` and `landed_at` and their `position` within
the file. Merges use these lineage columns to choose between duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.arguments import check_clock
from chartlake.functions.nested import first_key, first_value
from chartlake.functions.numbers import whole_number
from chartlake.functions.paths import file_stem
from chartlake.functions.text import strip_handle_sign
from chartlake.functions.times import (
    duration_seconds,
    parse_instant,
    utc_time_of_day,
    utc_date,
)
from chartlake.sources.documents import read_batch_items, read_items
from chartlake.tables import (
    AUTHOR,
    INGESTION_TIME,
    COMMENTS,
    COUNT_COLUMNS,
    INGESTION_DATE,
    LAKE_CATEGORIES,
    LAKE_VIDEOS,
    REGIONS,
    COMMENT_TEXT,
)

LINEAGE_COLUMNS = ("path", "landed_at", "position")


def flatten_regions(files_df: DataFrame) -> DataFrame:
    """Return the code and name of each item in a region list."""
    return read_items(files_df, "regions", REGIONS.columns).select(*REGIONS.columns)


def flatten_categories(files_df: DataFrame) -> DataFrame:
    """Return one row per item, with the region from the file name. Non-numeric IDs become null."""
    items_df = read_items(
        files_df.withColumn("region_code", file_stem(F.col("path"))), "categories"
    )
    return items_df.withColumn("category_id", whole_number(F.col("id"), "int")).select(
        *LAKE_CATEGORIES.columns, *LINEAGE_COLUMNS
    )


def video_rows(files_df: DataFrame, ingestion_time: str | None = None) -> DataFrame:
    """Flatten chart pages to one row per item. Unparseable counts and timestamps become null."""
    derived_columns = {
        "video_id": F.col("id"),
        "rating_type": first_key(F.col("ratings")),
        "rating_value": first_value(F.col("ratings")),
        "content_duration_seconds": duration_seconds(F.col("duration")),
        **{name: whole_number(F.col(name)) for name in COUNT_COLUMNS},
        **_date_time_columns(ingestion_time),
    }
    videos_df = read_batch_items(files_df, "videos").withColumns(derived_columns)
    return videos_df.selectExpr(*LAKE_VIDEOS.columns, *LINEAGE_COLUMNS)


def flatten_comments(
    files_df: DataFrame, ingestion_time: str | None = None
) -> DataFrame:
    """Flatten comment files to one row per item, keeping duplicates across regions."""
    derived_columns = {
        "comment_id": F.col("id"),
        AUTHOR: strip_handle_sign(F.col("author")),
        "content_channel_id": F.col("channel_id"),
        COMMENT_TEXT: F.col("text"),
        **_date_time_columns(ingestion_time),
    }
    comments_df = read_batch_items(files_df, "comments").withColumns(derived_columns)
    return comments_df.selectExpr(*COMMENTS.columns, *LINEAGE_COLUMNS)


def _date_time_columns(ingestion_time: str | None) -> dict[str, Column]:
    published_at = parse_instant(F.col("published_at"))
    return {
        "published_date_utc": utc_date(published_at),
        "published_time_utc": utc_time_of_day(published_at),
        INGESTION_DATE: F.col("run_date"),
        INGESTION_TIME: F.lit(check_clock(ingestion_time)),
    }
