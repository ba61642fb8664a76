"""Streaming sinks for the lake and warehouse tables. All state is stored in the tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.jobs.flatten import flatten_comments, video_rows
from chartlake.jobs.silver import most_liked_first
from chartlake.operators.calendar import collect_run_dates
from chartlake.operators.joins import find_missing_rows, prefilter_by_batch_keys
from chartlake.operators.merge import keep_best
from chartlake.operators.ranking import first_row_per_group, descending_nulls_last
from chartlake.operators.sets import difference
from chartlake.sources.merging import merge_into
from chartlake.sources.snapshots import SnapshotTable
from chartlake.sources.storage import Location
from chartlake.sources.warehouse import Warehouse
from chartlake.streaming.runner import StreamJob
from chartlake.tables import (
    CHART_ENTRY_KEY,
    COMMENTS,
    INGESTION_DATE,
    LAKE_VIDEOS,
    VIDEO_STATS,
)


class VideoUpsertSink:
    """Upserts videos, keeping the most recently landed row per video, region and run date."""

    def __init__(self, location: Location):
        self.table = SnapshotTable(location, [INGESTION_DATE])

    def follow(self, video_files: DataFrame, clock: str | None = None) -> StreamJob:
        """Return a job that upserts a stream of chart pages into the table."""
        order = descending_nulls_last("landed_at", "path", "position")

        def upsert_batch(batch_df: DataFrame) -> None:
            videos_df = video_rows(batch_df, clock).dropna(subset=["video_id"])
            latest_df = first_row_per_group(videos_df, CHART_ENTRY_KEY, order)
            merge_into(
                self.table, latest_df, CHART_ENTRY_KEY, partial(keep_best, order=order)
            )

        return StreamJob(video_files, upsert_batch)

    def read(self) -> DataFrame:
        """Return the videos as of the last micro-batch, with source path and landing time."""
        df = self.table.read()
        return df.selectExpr(*LAKE_VIDEOS.columns, "path AS source_path", "landed_at")


class CommentUpsertSink:
    """Upserts comments, keeping the latest run's row so late files cannot overwrite newer data.

    Each row stores its source path and position to break ties across micro-batches.
    """

    def __init__(self, location: Location):
        self.table = SnapshotTable(location, [INGESTION_DATE])

    def start_from(self, comments: DataFrame) -> None:
        """Initialize the table from lake comments if it does not already exist."""
        null_lineage = {
            "path": F.lit(None).cast("string"),
            "position": F.lit(None).cast("int"),
        }
        self.table.write(
            comments.dropna(subset=["comment_id"]).withColumns(null_lineage), "ignore"
        )

    def follow(self, comment_files: DataFrame, clock: str | None = None) -> StreamJob:
        """Return a job that upserts a stream of comment files into the table."""
        order = [F.desc(INGESTION_DATE), F.col("path").isNull(), *most_liked_first()]

        def upsert_batch(batch_df: DataFrame) -> None:
            df = (
                flatten_comments(batch_df, clock)
                .dropna(subset=["comment_id"])
                .drop("landed_at")
            )
            latest_df = first_row_per_group(df, ["comment_id"], order)
            merge_into(
                self.table, latest_df, ["comment_id"], partial(keep_best, order=order)
            )

        return StreamJob(comment_files, upsert_batch)

    def read(self) -> DataFrame:
        """Return the comments as of the last micro-batch."""
        return COMMENTS.conform(self.table.read())


class VideoStatsSink:
    """Appends new, deduplicated measurements from a stream of lake rows to the fact table.

    Keys already in the fact table when the stream first started belong to the batch loads and are
    skipped. They are persisted at `location` so that a restart does not mistake the stream's own
    output for batch-loaded rows.
    """

    def __init__(self, location: Location, warehouse: Warehouse):
        self._settled = SnapshotTable(location, [INGESTION_DATE])
        self._warehouse = warehouse

    def follow(self, lake_videos: DataFrame) -> StreamJob:
        """Return a job that loads the fact table from a stream of lake rows."""
        existing_keys = self._warehouse.read("video_stats").select(*CHART_ENTRY_KEY)
        self._settled.write(existing_keys, "ignore")
        return StreamJob(
            VIDEO_STATS.conform(lake_videos).dropna(subset=["video_id"]), self._append
        )

    def _append(self, batch_df: DataFrame) -> None:
        dates = collect_run_dates(batch_df)
        candidates_df = find_missing_rows(
            batch_df, self._settled.read(dates), CHART_ENTRY_KEY
        )
        existing_df = prefilter_by_batch_keys(
            self._warehouse.read("video_stats", dates), batch_df, CHART_ENTRY_KEY
        )
        self._warehouse.write(
            "video_stats", difference(candidates_df, existing_df), "append"
        )
