"""Spam detection: duplicate comment texts and the accounts that post them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.hashes import FINGERPRINT_COLUMNS, fingerprint
from chartlake.functions.text import null_if_empty, plain_text
from chartlake.operators.components import connected_components
from chartlake.operators.joins import lookup, with_group_size
from chartlake.operators.sizes import fits_broadcast, repartition_for_parsing
from chartlake.scratch import materialize
from chartlake.tables import AUTHOR, COMMENT_TEXT

# Shorter texts often match by chance.
MIN_TEXT_LENGTH = 20


def copied_comments(comments: DataFrame, min_videos: int = 3) -> DataFrame:
    """Find texts posted on at least `min_videos` videos, after normalizing case and whitespace."""
    candidates = _filter_long_texts(comments).select(
        "plain_text", "video_id", AUTHOR, "published_date_utc"
    )
    if not fits_broadcast(comments):
        candidates = _drop_rare_texts(candidates, min_videos)
    return (
        candidates.groupBy("plain_text")
        .agg(
            F.count("*").alias("comment_count"),
            F.count_distinct("video_id").alias("video_count"),
            F.count_distinct(null_if_empty(F.col(AUTHOR))).alias("author_count"),
            F.min("published_date_utc").alias("first_date"),
            F.max("published_date_utc").alias("last_date"),
        )
        .filter(F.col("video_count") >= min_videos)
    )


def find_spam_rings(comments: DataFrame) -> DataFrame:
    """Find connected components of authors linked by posting the same normalized text.

    Linking a text's authors to the one that sorts first gives the same components as all pairs.
    """
    authored_comments = _filter_long_texts(comments).filter(F.col(AUTHOR) != "")
    author_fingerprints = materialize(
        authored_comments.select(
            *fingerprint("plain_text"), F.col(AUTHOR).alias("source")
        )
    )
    shared_texts = (
        author_fingerprints.groupBy(*FINGERPRINT_COLUMNS)
        .agg(F.min("source").alias("target"), F.max("source").alias("last"))
        .filter(F.col("target") != F.col("last"))
    )
    rings = connected_components(
        lookup(author_fingerprints, shared_texts, FINGERPRINT_COLUMNS, "inner")
    )
    return with_group_size(rings.toDF(AUTHOR, "ring_id"), "ring_id", "ring_size")


def _filter_long_texts(comments: DataFrame) -> DataFrame:
    """Add normalized `plain_text` and drop comments where it is shorter than `MIN_TEXT_LENGTH`."""
    # A filter on the new column would be pushed down and normalize every text a second time.
    long_texts = F.filter(
        F.array(plain_text(F.col(COMMENT_TEXT))),
        lambda text: F.length(text) >= MIN_TEXT_LENGTH,
    )
    return repartition_for_parsing(comments).withColumn(
        "plain_text", F.explode(long_texts)
    )


def _drop_rare_texts(comments: DataFrame, min_occurrences: int) -> DataFrame:
    """Drop texts whose hash occurs fewer than `min_occurrences` times.

    This removes nearly all texts before they are shuffled. Hash collisions can only cause false
    positives, so no text that meets the threshold is lost.
    """
    hashed_comments = comments.withColumn("text_hash", F.xxhash64("plain_text"))
    frequent_hashes = (
        hashed_comments.groupBy("text_hash")
        .count()
        .filter(F.col("count") >= min_occurrences)
    )
    return lookup(
        hashed_comments,
        materialize(frequent_hashes.drop("count")),
        ["text_hash"],
        "semi",
    )
