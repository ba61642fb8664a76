"""Approximate analytics using mergeable sketches, where exact results would need a full shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.analytics.audience import filter_attributed_comments
from chartlake.functions.text import words
from chartlake.functions.times import month_of
from chartlake.operators.bloom import build_bloom_filter, screen
from chartlake.operators.calendar import collect_run_dates
from chartlake.operators.ranking import top_n_per_group
from chartlake.operators.sizes import repartition_for_parsing
from chartlake.scratch import materialize_with_metric
from chartlake.sources.snapshots import SnapshotTable
from chartlake.sources.storage import Location
from chartlake.tables import INGESTION_DATE, COMMENT_TEXT

# 2**13 registers give a standard error of 1.2 percent.
_DISTINCT_SKETCH_BITS = 13
# This size keeps the rank error to about 0.1 percent.
_QUANTILE_SKETCH_SIZE = 2048
# This many counters keep the count error below 0.025 percent of the total word count.
_MAX_TRACKED_WORDS = 12000
# Merge word sketches in two stages, so no single task receives a sketch from every partition.
_MERGE_GROUPS = 512


class CommenterSketches:
    """HyperLogLog sketches of commenters, stored per channel and run date."""

    def __init__(self, location: Location):
        self.table = SnapshotTable(location, [INGESTION_DATE])

    def update(self, comments: DataFrame) -> None:
        """Replace sketches for the run dates in `comments`; others are not read or rewritten."""
        sketches = (
            filter_attributed_comments(comments)
            .groupBy(F.col("channel").alias("channel_id"), INGESTION_DATE)
            .agg(
                F.count("*").alias("comment_count"),
                F.hll_sketch_agg("author", _DISTINCT_SKETCH_BITS).alias("authors"),
            )
        )
        snapshot = self.table.snapshot()
        snapshot.replace_partitions(
            collect_run_dates(comments) if snapshot.exists else [], sketches
        )

    def estimates(self) -> DataFrame:
        """Return comment counts and approximate distinct commenters, cubed by channel and month.

        A null channel or month marks the total across that dimension.
        """
        return (
            self.table.read()
            .withColumn("ingestion_month", month_of(F.col(INGESTION_DATE)))
            .cube("channel_id", "ingestion_month")
            .agg(
                F.sum("comment_count").alias("comment_count"),
                F.hll_sketch_estimate(F.hll_union_agg("authors")).alias(
                    "author_estimate"
                ),
            )
        )


class CommentIdBloomFilter:
    """A Bloom filter of the warehouse's comment IDs, using 1.5 bytes per ID."""

    def __init__(self, location: Location):
        self.table = SnapshotTable(location)

    def rebuild(self, stored_comments: DataFrame) -> None:
        """Build the filter from the given comments' IDs, overwriting any existing filter."""
        self.table.write(build_bloom_filter(stored_comments, "comment_id"), "overwrite")

    def screen(self, comments: DataFrame) -> DataFrame:
        """Flag possible matches as `maybe_stored`; the rest can be appended without a lookup."""
        comment_ids = comments.dropna(subset=["comment_id"]).select(
            "comment_id", INGESTION_DATE
        )
        return screen(comment_ids, "comment_id", self.table.read(), "maybe_stored")


def estimate_view_quantiles(
    videos: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate view count percentiles over each region's rows using a KLL sketch.

    Unlike `percentile_approx`, the sketch stores 64-bit integers without losing precision.
    """
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.map_from_arrays(
        F.lit(list(percentiles)), F.kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    return (
        videos.dropna(subset=["view_count"])
        .groupBy("region_code")
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_agg_bigint("view_count", _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
        .select("*", F.explode(estimates).alias("percentile", "view_estimate"))
        .select("region_code", "percentile", "row_count", "view_estimate")
    )


def estimate_frequent_words(comments: DataFrame, count: int = 20) -> DataFrame:
    """Estimate the `count` most frequent words per month using a frequent-items sketch.

    The sketch only returns words whose frequency exceeds its error bound. Months with too few such
    words fall back to exact counts.
    """
    month = F.col("ingestion_month")
    occurrences = repartition_for_parsing(comments).select(
        month_of(F.col(INGESTION_DATE)).alias("ingestion_month"),
        F.explode(words(F.col(COMMENT_TEXT))).alias("word"),
    )
    needs_fallback = F.size("top") < count
    summaries, fallback_months = materialize_with_metric(
        _sketch_top_words(occurrences, count),
        F.collect_set(F.when(needs_fallback, month)),
    )
    word_counts = summaries.filter(~needs_fallback).select(
        month, F.inline("top").alias("word", "count_estimate"), "total_words"
    )
    if fallback_months:
        exact_counts = (
            occurrences.filter(month.isin(*fallback_months))
            .groupBy(month, "word")
            .count()
        )
        word_counts = word_counts.union(
            exact_counts.join(summaries.drop("top"), "ingestion_month")
        )
    return top_n_per_group(
        word_counts, [month], [F.desc("count_estimate"), "word"], count, "word_rank"
    ).select(month, "word_rank", "word", "count_estimate", "total_words")


def _sketch_top_words(occurrences: DataFrame, count: int) -> DataFrame:
    """Return each month's exact `total_words` and its `top` words with estimated counts."""
    merged_sketch_sql = f"approx_top_k_combine(sketch, {_MAX_TRACKED_WORDS})"
    return (
        occurrences.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("ingestion_month", "merge_group")
        .agg(
            F.count("*").alias("total_words"),
            F.expr(f"approx_top_k_accumulate(word, {_MAX_TRACKED_WORDS})").alias(
                "sketch"
            ),
        )
        .groupBy("ingestion_month")
        .agg(
            F.sum("total_words").alias("total_words"),
            F.expr(f"approx_top_k_estimate({merged_sketch_sql}, {count})").alias("top"),
        )
    )
