"""Reports on comments. The data may be heavily skewed by video, author or text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.analytics.videos import get_view_snapshots
from chartlake.functions.numbers import floor_to
from chartlake.functions.text import null_if_empty, words
from chartlake.functions.times import days_between, epoch_seconds
from chartlake.operators.joins import as_of_join, lookup
from chartlake.operators.ranking import descending_nulls_last, top_n_per_group
from chartlake.operators.sizes import repartition_for_parsing
from chartlake.operators.skew import HotKeys
from chartlake.scratch import materialize
from chartlake.tables import AUTHOR, INGESTION_DATE, COMMENT_TEXT


def get_top_comments(comments: DataFrame, count: int = 3) -> DataFrame:
    """Return the `count` most liked comments for each video."""
    engagement_cols = ("like_count", "total_replies_count")
    order_by = [*descending_nulls_last(*engagement_cols), "comment_id"]
    valid_comments = comments.dropna(subset=["video_id", "comment_id"])
    return top_n_per_group(
        valid_comments, ["video_id"], order_by, count, "like_rank"
    ).select(
        "video_id", "like_rank", "comment_id", AUTHOR, COMMENT_TEXT, *engagement_cols
    )


def summarize_video_comments(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Aggregate collected comments per charted video, with coverage of its reported count."""
    reported_counts = (
        videos.dropna(subset=["video_id"])
        .groupBy("video_id")
        .agg(F.max("comment_count").alias("reported_comments"))
    )
    comment_stats = comments.groupBy("video_id").agg(
        F.count("*").alias("collected_comments"),
        F.count_distinct(null_if_empty(F.col(AUTHOR))).alias("author_count"),
        F.sum("like_count").alias("total_likes"),
        F.sum("total_replies_count").alias("total_replies"),
    )
    expected_count = F.col("reported_comments")
    return (
        reported_counts.join(comment_stats, "video_id", "left")
        .fillna(0, comment_stats.drop("video_id").columns)
        .withColumn(
            "coverage",
            F.when(expected_count > 0, F.col("collected_comments") / expected_count),
        )
    )


def join_views_as_of(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Join each comment to its video's latest view count as of the comment's publication date."""
    published_date_col = "published_date_utc"
    comments_with_views = as_of_join(
        comments.dropna(subset=["comment_id"]).select(
            "comment_id", "video_id", published_date_col
        ),
        get_view_snapshots(videos).withColumnRenamed(INGESTION_DATE, "snapshot_date"),
        ["video_id"],
        published_date_col,
        "snapshot_date",
    )
    snapshot_age = days_between(F.col("snapshot_date"), F.col(published_date_col))
    return comments_with_views.withColumn("snapshot_age_days", snapshot_age)


def filter_timestamped_comments(comments: DataFrame) -> DataFrame:
    """Keep comments with a known author and timestamp, and add `instant` in epoch seconds."""
    published_cols = ("published_date_utc", "published_time_utc")
    return (
        comments.filter(F.col(AUTHOR) != "")
        .dropna(subset=published_cols)
        .withColumn("instant", epoch_seconds(*map(F.col, published_cols)))
    )


def sessionize_comments(comments: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Group each author's comments into sessions, split by inactivity longer than `gap_seconds`.

    Most authors are sessionized by sorting their comments. For hot keys (authors with too many
    comments for one task), comments are grouped into time buckets of `gap_seconds`, so no bucket
    spans two sessions. Only the buckets are sorted, and their number is bounded by the time range
    however many comments a bot posts.
    """
    events = filter_timestamped_comments(comments).select(AUTHOR, "instant", "video_id")
    hot_keys = HotKeys.find(events, [AUTHOR])
    regular_events = events.filter(~hot_keys.is_hot) if hot_keys else events
    regular_sessions = _aggregate_sessions(
        _assign_session_numbers(regular_events, "instant", "instant", gap_seconds)
    )
    if not hot_keys:
        return regular_sessions
    time_bucket = floor_to(F.col("instant"), gap_seconds)
    hot_events = events.filter(hot_keys.is_hot).withColumn("slot", time_bucket)
    bucket_bounds = hot_events.groupBy(AUTHOR, "slot").agg(
        F.min("instant").alias("first"), F.max("instant").alias("last")
    )
    bucket_sessions = _assign_session_numbers(
        bucket_bounds, "first", "last", gap_seconds
    )
    return regular_sessions.union(
        _aggregate_sessions(lookup(hot_events, bucket_sessions, [AUTHOR, "slot"]))
    )


def _assign_session_numbers(
    intervals: DataFrame, start_col: str, end_col: str, gap_seconds: int
) -> DataFrame:
    """Add a per-author `session` number that increments after gaps longer than `gap_seconds`."""
    author_window = Window.partitionBy(AUTHOR).orderBy(start_col)
    is_new_session = F.col(start_col) - F.lag(end_col).over(author_window) > gap_seconds
    return intervals.withColumn("after_pause", is_new_session).withColumn(
        "session", F.count_if("after_pause").over(author_window)
    )


def _aggregate_sessions(comments: DataFrame) -> DataFrame:
    return (
        comments.groupBy(AUTHOR, "session")
        .agg(
            F.timestamp_seconds(F.min("instant")).alias("started_at"),
            F.timestamp_seconds(F.max("instant")).alias("ended_at"),
            F.count("*").alias("comment_count"),
            F.count_distinct("video_id").alias("video_count"),
        )
        .drop("session")
    )


def extract_channel_keywords(comments: DataFrame, count: int = 5) -> DataFrame:
    """Return each channel's top keywords: words frequent in its comments and rare elsewhere."""
    channel_word_counts = materialize(
        repartition_for_parsing(comments)
        .dropna(subset=["content_channel_id"])
        .select(
            F.col("content_channel_id").alias("channel_id"),
            F.explode(words(F.col(COMMENT_TEXT))).alias("word"),
        )
        .groupBy("channel_id", "word")
        .agg(F.count("*").alias("word_count"))
    )
    word_count = F.col("word_count")
    word_totals = channel_word_counts.groupBy("word").agg(
        F.sum(word_count).alias("total_count")
    )
    scored_words = lookup(
        channel_word_counts.filter(word_count > 1), word_totals, ["word"]
    ).withColumn("score", word_count.cast("double") * word_count / F.col("total_count"))
    return top_n_per_group(
        scored_words, ["channel_id"], [F.desc("score"), "word"], count, "word_rank"
    ).select("channel_id", "word_rank", "word", "word_count", "total_count", "score")
