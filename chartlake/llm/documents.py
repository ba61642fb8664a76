"""Shared helpers for sanitizing document text, building row keys and sampling training data."""

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.operators.ranking import first_row_per_group


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's own columns."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def row_key() -> Column:
    """Combine the id and text hash into a key that separates texts with duplicate or null ids."""
    return F.concat_ws(":", F.col("doc_id").cast("long"), F.xxhash64(sanitize_text()))


def filter_by_row_keys(documents: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return one row of `documents`, with all its columns, for each `row_key` in `row_keys`.

    A hash of the other columns breaks ties between rows with the same id and text. These duplicates
    are dropped before the only shuffle of the texts, so they cannot cause skew.
    """
    key_col, rank_col = (f"{name}_{uuid.uuid4().hex}" for name in ("key", "place"))
    other_columns = F.struct("*").dropFields("text")
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(other_columns.cast("string"))
    )
    return (
        documents.withColumn(key_col, row_key())
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .join(row_keys.select(F.col("row_key").alias(key_col)), key_col, "semi")
        .drop(key_col, rank_col)
    )


def collect_labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a deterministic training sample of untruncated `text` values and their `label`.

    `labels` has `doc_id` and `label`; rows with nulls and duplicate rows are dropped. Rows are taken
    in hash order, up to `max_rows` rows or `max_bytes` of text. If several documents share an id,
    the text that sorts first is used. Only the sampled labels are broadcast, so the documents are
    scanned without a shuffle.
    """
    order = [F.xxhash64("doc_id"), "label"]
    valid_labels = (
        labels.select(F.col("doc_id").cast("long"), "label").dropna().distinct()
    )
    sampled_labels = F.broadcast(valid_labels.orderBy(*order).limit(max_rows))
    labelled = select_id_and_text(documents).join(sampled_labels, "doc_id")
    texts = first_row_per_group(labelled, ["doc_id", "label"], ["text"])
    cumulative_window = Window.partitionBy(F.lit(0)).orderBy(*order)
    return (
        texts.filter(F.octet_length("text") <= max_bytes)
        .withColumn("place", F.row_number().over(cumulative_window))
        .withColumn("bytes", F.sum(F.octet_length("text")).over(cumulative_window))
        .filter(F.col("bytes") <= max_bytes)
        .select("place", "text", "label")
        .toArrow()
        .sort_by("place")
    )
