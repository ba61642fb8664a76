"""Streaming aggregations, held in Spark's state store and published as tables.

The state is one small record per key. Each micro-batch upserts only the records it changed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.times import utc_date, utc_hour_start
from chartlake.operators.joins import lookup
from chartlake.scratch import materialize, temporary_folder
from chartlake.sources.documents import count_items, with_batch_columns
from chartlake.sources.merging import merge_into
from chartlake.sources.raw import FileTables
from chartlake.sources.snapshots import SnapshotTable
from chartlake.sources.storage import Location
from chartlake.streaming.runner import StreamJob
from chartlake.tables import INGESTION_DATE, GLOBAL_REGION_CODE


class LandingMonitor:
    """Counts files, items, unusable files and late files by kind, region and landing hour."""

    _KEYS = ("kind", "region_code", "hour_start")

    def __init__(self, location: Location):
        self.table = SnapshotTable(location, ["landing_date"])

    def follow(self, video_files: DataFrame, comment_files: DataFrame) -> StreamJob:
        """Return a job that updates the totals from the video and comment file streams."""
        files_df = FileTables(
            {"videos": video_files, "comments": comment_files}
        ).batch_files()
        landed_at = F.col("landed_at")
        item_count = F.col("items")
        totals_df = (
            with_batch_columns(files_df)
            .withColumn("items", count_items(F.col("body")))
            .withColumn("hour_start", utc_hour_start(landed_at))
            .withColumn("late", utc_date(landed_at) > F.col("run_date").cast("date"))
            .groupBy(*self._KEYS)
            .agg(
                F.count("*").alias("file_count"),
                F.coalesce(F.sum(item_count), F.lit(0)).alias("item_count"),
                F.count_if(item_count.isNull()).alias("unusable_files"),
                F.count_if("late").alias("late_files"),
            )
            .withColumn("landing_date", utc_date(F.col("hour_start")).cast("string"))
        )
        return StreamJob(
            totals_df, lambda df: merge_into(self.table, df, self._KEYS), "update"
        )

    def read(self) -> DataFrame:
        """Return the totals as of the last micro-batch."""
        return self.table.read().drop("landing_date")


class VideoTracker:
    """Tracks each video's chart history. Per-video state grows only with run dates and regions."""

    def __init__(self, location: Location):
        self.table = SnapshotTable(location, ["first_date"])

    def follow(self, lake_videos: DataFrame) -> StreamJob:
        """Return a job that updates the chart history from an append-only stream."""
        return StreamJob(_aggregate_chart_history(lake_videos), self._publish, "update")

    def follow_table(self, lake_videos: SnapshotTable) -> StreamJob:
        """Return a job that updates the chart history from a lake table that receives upserts.

        A running maximum cannot retract a value when a row is corrected, so the history of each
        video in a micro-batch is recomputed from the lake table.
        """

        def recompute_history(batch_df: DataFrame) -> None:
            with temporary_folder(batch_df.sparkSession, "careers") as temp_dir:
                changed_ids = materialize(batch_df.distinct(), temp_dir)
                self._publish(
                    _aggregate_chart_history(
                        lookup(lake_videos.read(), changed_ids, ["video_id"], "semi")
                    )
                )

        return StreamJob(lake_videos.stream(["video_id"]), recompute_history)

    def _publish(self, history_df: DataFrame) -> None:
        merge_into(self.table, history_df, ["video_id"])

    def read(self) -> DataFrame:
        """Return the chart history as of the last micro-batch."""
        return self.table.read()


def _aggregate_chart_history(lake_videos: DataFrame) -> DataFrame:
    date = F.col(INGESTION_DATE)
    views = F.col("view_count")
    earliest_first = -F.unix_date(date.cast("date"))
    peak_sort_key = F.when(views.isNotNull(), F.struct(views, earliest_first))
    return (
        lake_videos.dropna(subset=["video_id"])
        .groupBy("video_id")
        .agg(
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            F.size(F.collect_set(date)).alias("run_count"),
            F.size(F.collect_set("region_code")).alias("region_count"),
            F.max(views).alias("peak_views"),
            F.max_by(date, peak_sort_key).alias("peak_date"),
            F.min(F.when(F.col("region_code") == GLOBAL_REGION_CODE, date)).alias(
                "global_date"
            ),
        )
    )
