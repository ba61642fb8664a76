"""Data marts for reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup
from chartlake.operators.ranking import first_row_per_group, ascending_nulls_last
from chartlake.sources.lake import TableReader
from chartlake.sources.snapshots import SnapshotTable
from chartlake.sources.storage import Location
from chartlake.tables import CHART_ENTRY_KEY, COUNT_COLUMNS, INGESTION_DATE

_TRACKED_COLUMNS = ("video_title", "channel_name", "category_id")


def video_stats_mart(warehouse: TableReader) -> DataFrame:
    """Enrich the video stats fact table with video, category and region names.

    The warehouse does not enforce unique keys, so each side is deduplicated before the join.
    """
    facts = (
        warehouse.read("video_stats")
        .dropna(subset=["video_id"])
        .groupBy(*CHART_ENTRY_KEY)
        .agg(*(F.max(col_name).alias(col_name) for col_name in COUNT_COLUMNS))
    )
    attribute_cols = ("category_key", "video_title", "channel_name")
    videos = first_row_per_group(
        warehouse.read("videos").select("video_id", *attribute_cols),
        ["video_id"],
        ascending_nulls_last(*attribute_cols),
    )
    categories = warehouse.read("categories").select("category_key", "category_title")
    regions = (
        warehouse.read("regions")
        .groupBy("region_code")
        .agg(F.min("region_name").alias("region_name"))
    )
    return (
        lookup(facts, regions, ["region_code"])
        .join(lookup(videos, categories, ["category_key"]), "video_id", "left")
        .select(
            *CHART_ENTRY_KEY,
            "region_name",
            "video_title",
            "channel_name",
            "category_title",
            *COUNT_COLUMNS
        )
    )


def write_video_stats_mart(warehouse: TableReader, location: Location) -> SnapshotTable:
    """Write the mart partitioned by ingestion date, overwriting any existing data."""
    table = SnapshotTable(location, [INGESTION_DATE])
    table.write(video_stats_mart(warehouse), "overwrite")
    return table


def build_video_history(videos: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each video's title, channel name and category."""
    states = (
        videos.dropna(subset=["video_id"])
        .groupBy("video_id", INGESTION_DATE)
        .agg(
            F.struct(
                *(F.min(col_name).alias(col_name) for col_name in _TRACKED_COLUMNS)
            ).alias("state")
        )
    )
    video_window = Window.partitionBy("video_id").orderBy(INGESTION_DATE)
    return (
        states.withColumn(
            "unchanged", F.lag("state").over(video_window).eqNullSafe(F.col("state"))
        )
        .filter(~F.col("unchanged"))
        .select(
            "video_id",
            F.row_number().over(video_window).alias("version"),
            "state.*",
            F.col(INGESTION_DATE).alias("valid_from"),
            F.lead(INGESTION_DATE).over(video_window).alias("valid_to"),
        )
    )


def write_video_history(videos: DataFrame, location: Location) -> SnapshotTable:
    """Write the video history table, overwriting any existing data."""
    table = SnapshotTable(location)
    table.write(build_video_history(videos), "overwrite")
    return table
