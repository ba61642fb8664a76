"""Streaming views that need the full history of their input.

With no bound on late data, state can never be evicted, so it is stored in a partitioned table (the
ledger) instead of on the executors. Each micro-batch appends its new entries to the ledger, and
results are then recomputed for the affected groups only.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.numbers import floor_to
from chartlake.functions.times import (
    HOUR,
    month_of,
    parse_instant,
    utc_date,
    utc_hour_start,
)
from chartlake.operators.joins import lookup, find_missing_rows
from chartlake.scratch import materialize_with_metric, temporary_folder
from chartlake.sources.documents import BATCH_COLUMNS, read_batch_items, read_items
from chartlake.sources.snapshots import SnapshotTable
from chartlake.sources.storage import Location
from chartlake.streaming.runner import StreamJob

_MICROS_PER_SECOND = 1_000_000


class LedgerView(ABC):
    """A materialized view over a stream's deduplicated entries, refreshed incrementally by group.

    Groups are keyed by `video_id` and `partition_col` (a date or month). Entries must not contain
    nulls.
    """

    def __init__(self, location: Location, partition_col: str):
        self._spark = location.spark
        self._partition = partition_col
        self._ledger = SnapshotTable(location / "ledger", [partition_col])
        self.table = SnapshotTable(location / "results", [partition_col])

    @abstractmethod
    def derive(self, entries_df: DataFrame) -> DataFrame:
        """Compute the result rows from complete groups of ledger entries."""

    def absorb(self, df: DataFrame) -> None:
        """Process a micro-batch. A replayed batch adds no entries but still refreshes results."""
        if not self.table.exists():
            self._ledger.write(df.distinct(), "overwrite")
            self.table.write(self.derive(self._ledger.read()), "error")
            return
        with temporary_folder(self._spark, "batch") as temp_dir:
            partitions_metric = F.collect_set(self._partition)
            df, partitions = materialize_with_metric(
                df.distinct(), partitions_metric, temp_dir
            )
            new_df = find_missing_rows(df, self._ledger.read(partitions), df.columns)
            self._ledger.write(new_df, "append")
            self._refresh(df.select(self._partition, "video_id").distinct(), partitions)

    def read(self) -> DataFrame:
        """Return the results as of the latest micro-batch."""
        return self.table.read().drop(self._partition)

    def _refresh(self, keys_df: DataFrame, partitions: Sequence[str]) -> None:
        snapshot = self.table.snapshot()
        unchanged_df = lookup(
            snapshot.read(partitions), keys_df, keys_df.columns, "anti"
        )
        updated_df = self.derive(
            lookup(self._ledger.read(partitions), keys_df, keys_df.columns, "semi")
        )
        snapshot.replace_partitions(partitions, updated_df.unionByName(unchanged_df))


class HourlyComments(LedgerView):
    """Exact distinct comment counts per video and UTC hour of publication."""

    def __init__(self, location: Location):
        super().__init__(location, "month")

    def follow(self, comment_files_df: DataFrame) -> StreamJob:
        """Build the job that updates the counts from a stream of comment files."""
        items_df = read_items(
            comment_files_df, "comments", ["id", "video_id", "published_at"]
        )
        hour_start = utc_hour_start(parse_instant(F.col("published_at")))
        entries_df = (
            items_df.select("video_id", hour_start.alias("hour_start"), "id")
            .dropna()
            .withColumn("month", month_of(utc_date(F.col("hour_start")).cast("string")))
        )
        return StreamJob(entries_df, self.absorb)

    def derive(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.groupBy("video_id", "hour_start", "month").agg(
            F.count("*").alias("comment_count")
        )


class ChartCommentMatches(LedgerView):
    """Left join of charted videos to their comment files that landed within `limit_seconds`.

    An unmatched video immediately gets a row with nulls, which is replaced when a match arrives.
    Output is not delayed by a watermark, so the table is complete after every micro-batch.
    """

    _MATCH_KEYS = (*BATCH_COLUMNS, "video_id", "period")

    def __init__(self, location: Location, limit_seconds: int = HOUR):
        super().__init__(location, "run_date")
        self._limit = limit_seconds * _MICROS_PER_SECOND

    def follow(
        self, video_files_df: DataFrame, comment_files_df: DataFrame
    ) -> StreamJob:
        """Build the job that updates the matches from the video and comment file streams."""

        def extract_entries(
            files_df: DataFrame, kind: str, video_id_col: str
        ) -> DataFrame:
            return read_batch_items(files_df, kind, [video_id_col]).select(
                F.lit(kind).alias("kind"),
                *BATCH_COLUMNS,
                F.col(video_id_col).alias("video_id"),
                "path",
                F.unix_micros("landed_at").alias("landed"),
            )

        entries_df = extract_entries(video_files_df, "videos", "id").union(
            extract_entries(comment_files_df, "comments", "video_id")
        )
        return StreamJob(entries_df.dropna(subset=["video_id"]), self.absorb)

    def derive(self, entries_df: DataFrame) -> DataFrame:
        def build_join_side(
            kind: str, path_col: str, time_col: str, bucket: Column
        ) -> DataFrame:
            files_df = entries_df.filter(F.col("kind") == kind).withColumn(
                "period", bucket
            )
            return files_df.select(
                *self._MATCH_KEYS,
                F.col("path").alias(path_col),
                F.col("landed").alias(time_col),
            )

        # A match lands in the video file's time bucket or the next, so join only those buckets.
        bucket = floor_to(F.col("landed"), self._limit)
        candidate_buckets = F.explode(F.array(bucket, bucket - self._limit))
        videos_df = build_join_side("videos", "video_path", "asked", bucket)
        comments_df = build_join_side(
            "comments", "comment_path", "answered", candidate_buckets
        )
        delay = F.col("answered") - F.col("asked")
        joined_df = lookup(
            videos_df,
            comments_df,
            self._MATCH_KEYS,
            where=delay.between(0, self._limit),
        )
        return joined_df.select(
            "video_path",
            "video_id",
            "comment_path",
            F.floor(delay / _MICROS_PER_SECOND).alias("delay_seconds"),
            "run_date",
        )
