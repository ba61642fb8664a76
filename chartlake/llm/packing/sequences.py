"""Split documents into pieces, assign each a position in a sequence, and assemble the sequences."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.documents import select_id_and_text
from chartlake.llm.packing.layout import Slots, plan_layout
from chartlake.llm.tokens import DocumentEncoder, with_token_ids
from chartlake.scratch import materialize

# Equal-length pieces are ranked in groups: at most this many in total, plus one per length.
_RANK_GROUPS = 1 << 16
_MIN_RANK_GROUP_SIZE = 32


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    window: int = 1024,
    depth: int = 3,
    max_padding: int = 16,
) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most `window` tokens.

    Each document is split into full windows and a remainder. Up to `depth` remainders are combined
    to fill a sequence exactly, and the others are packed greedily. A remainder is split again only
    if that would need over `max_padding` padding tokens, so only the last sequence may need more.

    Returns one row per piece: `doc_id`, its `start` in the document, its `length`, its `ids` as
    binary, `doc_tokens`, and its `offset` in the sequence `sequence_id`. Sequence ids and offsets
    are zero-based, contiguous and independent of the input partitioning.

    A null or empty text yields only the end token, and a very long one spans multiple sequences.
    Equal-length pieces are ordered by hash. Rows with null or duplicate ids are packed normally,
    other columns are ignored, and an empty input stays empty. Only the length histogram is
    collected to the driver, and the broadcast layout has a few rows per length.
    """
    if window < 1 or depth < 1:
        raise ValueError("the window and the depth must be at least 1")
    itemsize = encoder.dtype.itemsize
    pieces_df = materialize(
        _split_into_pieces(
            with_token_ids(select_id_and_text(documents), encoder), window, itemsize
        )
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces_df.groupBy("length").count().collect():
        histogram[length] = count
    layout = np.array(plan_layout(histogram, depth, max_padding), np.int64)
    columns = layout.reshape(-1, len(Slots._fields)).T
    slots_df = documents.sparkSession.createDataFrame(
        pa.table(list(columns), Slots._fields)
    )

    slot_idx = F.col("rank") - F.col("first_rank")
    position = F.col("position") + window * F.expr(
        "(rank - first_rank) DIV per_sequence"
    )
    placed_df = (
        _rank_within_length(pieces_df, histogram)
        .join(F.broadcast(slots_df), "length")
        .filter(slot_idx.between(0, F.col("pieces") - 1))
        .withColumn(
            "position", position + slot_idx % F.col("per_sequence") * F.col("length")
        )
    )
    return _split_at_sequence_boundaries(placed_df, window, itemsize)


def assemble_sequences(
    pieces_df: DataFrame, dtype: np.dtype, window: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `n_tokens`, padded `ids` and piece metadata.

    `doc_ids` and `lengths` list the pieces in order, as needed to build an attention mask.
    Sequences whose length is a power of two are not padded; all others are padded to `window`.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    size = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    padding = F.lit(np.array([padding_id], dtype).tobytes())
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(concatenated_ids, size * dtype.itemsize, padding).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _ids(start: Column, length: Column, itemsize: int) -> Column:
    return F.substring("ids", start * itemsize + 1, length * itemsize).alias("ids")


def _split_into_pieces(encoded_df: DataFrame, window: int, itemsize: int) -> DataFrame:
    """Split into full windows and remainders. `lot` is a hash used to order equal-length pieces."""
    doc_tokens = F.col("doc_tokens")

    def build_piece(start: Column) -> Column:
        length = F.least(F.lit(window), doc_tokens - start)
        return F.struct(
            start.alias("start"), length.alias("length"), _ids(start, length, itemsize)
        )

    starts = F.sequence(F.lit(0), doc_tokens - 1, F.lit(window).cast("long"))
    return (
        encoded_df.withColumn("doc_tokens", F.expr(f"length(ids) DIV {itemsize}"))
        .select("doc_id", "doc_tokens", F.inline(F.transform(starts, build_piece)))
        .withColumn("lot", F.xxhash64("doc_id", "doc_tokens", "start", "ids"))
    )


def _rank_within_length(pieces_df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the pieces of each length from 0, salting frequent lengths into groups to avoid skew."""
    group_size = max(_MIN_RANK_GROUP_SIZE, -(-histogram.sum() // _RANK_GROUPS))
    num_groups = F.expr(f"array({', '.join(map(str, histogram // group_size + 1))})")
    salted_df = pieces_df.withColumn(
        "group", F.pmod("lot", num_groups[F.col("length").cast("int")])
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    base_ranks_df = (
        salted_df.groupBy("length", "group")
        .count()
        .select("length", "group", (running_count - F.col("count")).alias("base"))
    )
    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("lot")
    )
    return salted_df.join(F.broadcast(base_ranks_df), ["length", "group"]).withColumn(
        "rank", F.col("base") + rank_in_group - 1
    )


def _split_at_sequence_boundaries(
    placed_df: DataFrame, window: int, itemsize: int
) -> DataFrame:
    head_length = F.least("length", window - F.col("position") % window)
    parts = F.array(
        F.struct(F.lit(0).cast("long").alias("skipped"), head_length.alias("taken")),
        F.struct(
            head_length.alias("skipped"), (F.col("length") - head_length).alias("taken")
        ),
    )
    part_offset = F.col("skipped")
    part_length = F.col("taken")
    return (
        placed_df.select("*", F.inline(parts))
        .filter(part_length > 0)
        .select(
            "doc_id",
            (F.col("start") + part_offset).alias("start"),
            part_length.alias("length"),
            _ids(part_offset, part_length, itemsize),
            "doc_tokens",
            F.expr(f"(position + skipped) DIV {window}").alias("sequence_id"),
            ((F.col("position") + part_offset) % window).alias("offset"),
        )
    )
