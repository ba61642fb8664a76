"""Sketch-based estimates, validated against error bounds instead of reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.analytics import estimates
from chartlake.scratch import scratch_folder
from chartlake.sources.datasets import read_table


def approx_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct commenters per channel and month, with totals, from stored sketches.

    Unlike distinct counts, sketches are mergeable, so new runs never need to rescan old comments.
    A null channel or month marks a total across that dimension. The typical error is about 1%.
    """
    sketches = estimates.CommenterSketches(scratch_folder(spark, "commenters"))
    sketches.update(read_table(spark, data_dir, "lake_comments"))
    return sketches.estimates()


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate view count percentiles for each region's charts.

    Returns one row per region and percentile (10, 50, 90 and 99). Each estimate is an observed view
    count with a rank error well below 0.5%.
    """
    return estimates.estimate_view_quantiles(read_table(spark, data_dir, "lake_videos"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 20 most frequent words in each month's comments.

    The vocabulary is never shuffled. `total_words` is exact, and the error in each word's count is
    less than 0.025% of that total.
    """
    return estimates.estimate_frequent_words(
        read_table(spark, data_dir, "lake_comments")
    )


def approx_known_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check lake comments against a persisted Bloom filter of warehouse comment IDs.

    If `maybe_stored` is false, the comment is guaranteed to be new and can be appended without a
    duplicate check. The false positive rate is about 1 in 250.
    """
    bloom_filter = estimates.CommentIdBloomFilter(
        scratch_folder(spark, "known-comments")
    )
    bloom_filter.rebuild(read_table(spark, data_dir, "dw_comments"))
    return bloom_filter.screen(read_table(spark, data_dir, "lake_comments"))
