"""Skew-resistant exact deduplication of documents, ignoring whitespace.

Duplicates are aggregated in three stages: per Arrow batch, per digest and salt, and across the salts
of each digest. Every stage compares the full content, so the digest is only a partitioning key and
hash collisions cannot cause false matches. Only each group's representative carries its content to
the next stage, and no task processes more than one salt's share of a text's duplicates.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chartlake.llm.documents import select_id_and_text, filter_by_row_keys, row_key
from chartlake.operators.joins import lookup
from chartlake.scratch import materialize

WHITESPACE = b" \t\n\v\f\r"

_BATCH_DEDUP_SCHEMA = pa.schema(
    {
        "digest": pa.string(),
        "content": pa.binary(),
        "members": pa.list_(pa.int64()),
        "doc_id": pa.int64(),
        "chars": pa.int32(),
        "row_key": pa.string(),
    }
)
_SALT_GROUP_KEYS = ["digest", "salt", "variant"]


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def find_exact_duplicates(
    documents: DataFrame, num_salts: int = 256, digest: Callable[[bytes], str] = sha256
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each row of `documents`.

    Texts are duplicates if they match after removing `WHITESPACE`, and `digest` is the hash of that
    normalized text. Each group keeps the text with the most code points, breaking ties by smallest
    id with nulls last. Null, empty and blank texts form one group. Repeated rows count as
    duplicates, and exactly one row per group is marked `kept`. Long texts are compared in full,
    other columns are ignored, and empty input returns no rows.
    """
    aggregated = materialize(_preaggregate_duplicates(documents, num_salts, digest))
    group_results = aggregated.where("won_salt").select(
        *_SALT_GROUP_KEYS, "keep_id", "group_size"
    )
    batches = lookup(
        aggregated.select(*_SALT_GROUP_KEYS, "members", "won"),
        group_results,
        _SALT_GROUP_KEYS,
    )
    return batches.select("*", F.posexplode("members").alias("place", "doc_id")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("won") & (F.col("place") == 0)).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(documents: DataFrame, num_salts: int = 256) -> DataFrame:
    """Return the rows `find_exact_duplicates` keeps, preserving all columns regardless of name."""
    kept_keys = (
        _preaggregate_duplicates(documents, num_salts, sha256)
        .where("won")
        .select("row_key")
    )
    return filter_by_row_keys(documents, materialize(kept_keys))


def _preaggregate_duplicates(
    documents: DataFrame, num_salts: int, digest: Callable[[bytes], str]
) -> DataFrame:
    """Return one row per content and batch. `keep_id` and `group_size` are valid only if `won_salt`."""
    if num_salts < 1:
        raise ValueError("there must be at least one salt")
    priority_order = [F.desc("chars"), F.asc_nulls_last("doc_id"), "row_key"]
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    batch_deduped = (
        select_id_and_text(documents)
        .withColumns({"chars": F.length("text"), "row_key": row_key()})
        .mapInArrow(
            partial(_deduplicate_batches, digest),
            from_arrow_schema(_BATCH_DEDUP_SCHEMA),
        )
        # Salt by partition id: a retried task may batch rows differently but routes them the same way.
        .withColumn("salt", F.spark_partition_id() % num_salts)
    )

    salt_window = Window.partitionBy("digest", "salt", "content").orderBy(
        *priority_order
    )
    variant = F.dense_rank().over(
        Window.partitionBy("digest", "salt").orderBy("content")
    )
    salt_ranked = (
        batch_deduped.withColumn("variant", variant)
        .withColumns(
            {
                "won_salt": F.row_number().over(salt_window) == 1,
                "salt_size": F.sum(F.size("members")).over(
                    salt_window.rowsBetween(*full_frame)
                ),
            }
        )
        .withColumn("content", F.when(F.col("won_salt"), F.col("content")))
    )

    # Co-locate only the representatives of each salt; the other rows stay salted to avoid skew.
    duplicate_salt = F.when(~F.col("won_salt"), F.col("salt"))
    cross_salt_window = Window.partitionBy("digest", duplicate_salt, "content").orderBy(
        *priority_order
    )
    return salt_ranked.select(
        *_SALT_GROUP_KEYS,
        "members",
        "row_key",
        "won_salt",
        (F.col("won_salt") & (F.row_number().over(cross_salt_window) == 1)).alias(
            "won"
        ),
        F.first("doc_id")
        .over(cross_salt_window.rowsBetween(*full_frame))
        .alias("keep_id"),
        F.sum("salt_size")
        .over(cross_salt_window.rowsBetween(*full_frame))
        .alias("group_size"),
    )


def _deduplicate_batches(
    digest: Callable[[bytes], str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the top-ranked row per normalized text in each batch.

    `members` lists the ids of all rows in the group, starting with the one that is kept.
    """
    priority_order = [
        ("chars", "descending"),
        ("doc_id", "ascending"),
        ("row_key", "ascending"),
    ]
    for batch in batches:
        texts, ids = batch["text"].cast(pa.large_binary()), batch["doc_id"].to_pylist()
        groups: dict[bytes, list[int]] = {}
        for row in pc.sort_indices(batch, priority_order).to_pylist():
            groups.setdefault(
                texts[row].as_py().translate(None, WHITESPACE), []
            ).append(row)
        representatives = batch.drop_columns("text").take(
            [rows[0] for rows in groups.values()]
        )
        columns = {
            "digest": [digest(content) for content in groups],
            "content": list(groups),
            "members": [[ids[row] for row in rows] for rows in groups.values()],
            **{name: representatives[name] for name in representatives.column_names},
        }
        yield pa.record_batch(columns, schema=_BATCH_DEDUP_SCHEMA)
