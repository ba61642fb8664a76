"""Exact set overlaps, computed without generating every pair of sets that share a popular member."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.nested import named_struct
from chartlake.operators.joins import lookup, with_group_size
from chartlake.scratch import materialize

_PAIR = ("set_a", "set_b", "size_a", "size_b")
_SETS_PER_BLOCK = 256


def find_similar_sets(
    memberships: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Find all set pairs with at least `min_shared` common members and `min_jaccard` similarity.

    `memberships` is a materialized table of distinct (`set_id`, `member`) rows. The result has
    `set_a`, `set_b`, `size_a`, `size_b` and `shared`, with `set_a` < `set_b`.

    Uses prefix filtering (Chaudhuri et al., 2006). A set that must share t members still shares one
    after any t - 1 are removed. Up to t - 1 of its most frequent members (the suffix, or `tail`)
    are therefore skipped, and only the rest (the prefix) generate candidate pairs. Suffixes are
    then checked only for candidates that can still qualify, which makes the count exact.

    For a Jaccard threshold J, the larger set of a pair must share a fraction J of its members, but
    the smaller must share 2J / (1 + J), which gives it a longer suffix (Xiao et al., 2008).
    """

    def meets_thresholds(shared: Column) -> Column:
        union_size = F.col("size_a") + F.col("size_b") - shared
        is_similar = (
            shared * min_jaccard.denominator >= union_size * min_jaccard.numerator
        )
        return (shared >= min_shared) & is_similar

    members = materialize(_split_prefix_suffix(memberships, min_shared, min_jaccard))
    # A shared member that is not in both prefixes is in the suffix of the set with the lower cutoff.
    suffix_size = F.when(F.col("a_is_cut_first"), F.col("tail_a")).otherwise(
        F.col("tail_b")
    )
    candidates = materialize(
        _join_on_prefixes(members)
        .filter(meets_thresholds(F.col("size_a")))
        .withColumn("a_is_cut_first", F.col("cut_a") <= F.col("cut_b"))
        .groupBy(*_PAIR, "a_is_cut_first", suffix_size.alias("tail"))
        .agg(F.count("*").alias("in_heads"))
        .filter(meets_thresholds(F.col("in_heads") + F.col("tail")))
    )
    sets = [
        named_struct(name=F.col(f"set_{side}"), size=F.col(f"size_{side}"))
        for side in "ab"
    ]
    first, second = F.least(*sets), F.greatest(*sets)
    return (
        _count_shared_members(candidates, members)
        .filter(meets_thresholds(F.col("shared")))
        .select(first["name"], second["name"], first["size"], second["size"], "shared")
        .toDF(*_PAIR, "shared")
    )


def _count_shared_members(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Count `shared` members per pair: prefix matches plus one suffix's matches in the other set."""

    def pick_by_lower_cutoff(a: str, b: str) -> Column:
        return F.when(F.col("a_is_cut_first"), F.col(a)).otherwise(F.col(b))

    suffixes = members.filter("popularity > cut_a").select(
        "set_id", "member", "popularity", "cut_a", "cut_b"
    )
    in_suffix = F.col("popularity") > pick_by_lower_cutoff("cut_a", "cut_b")
    keyed_candidates = candidates.withColumn(
        "set_id", pick_by_lower_cutoff("set_a", "set_b")
    )
    return (
        lookup(keyed_candidates, suffixes, ["set_id"], where=in_suffix)
        .withColumn("set_id", pick_by_lower_cutoff("set_b", "set_a"))
        .join(members.select("set_id", "member", "size"), ["set_id", "member"], "left")
        .groupBy(*_PAIR)
        .agg((F.max("in_heads") + F.count("size")).alias("shared"))
    )


def _split_prefix_suffix(
    memberships: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Return members of multiple sets, with their frequency (`popularity`) and per-set statistics.

    `cut_*` is the highest popularity in a set's prefix, and `tail_*` counts the members above it.
    The `_a` columns apply when the set is the smaller of a pair, and `_b` when it is the larger.
    Both come from a popularity histogram, which avoids sorting the members of large sets.
    """
    with_popularity = materialize(with_group_size(memberships, "member", "popularity"))
    popularity = F.col("popularity")
    count = F.col("count")
    cumulative_count = F.col("from_top")
    set_window = Window.partitionBy("set_id")
    agg_exprs = []
    for side, min_fraction in (
        ("a", 2 * min_jaccard / (1 + min_jaccard)),
        ("b", min_jaccard),
    ):
        in_prefix = (cumulative_count >= min_shared) & (
            cumulative_count * min_fraction.denominator
            >= F.col("size") * min_fraction.numerator
        )
        agg_exprs.append(F.max(F.when(in_prefix, popularity)).alias(f"cut_{side}"))
        agg_exprs.append(
            F.sum(F.when(in_prefix, 0).otherwise(count)).alias(f"tail_{side}")
        )
    set_stats = (
        with_popularity.groupBy("set_id", popularity)
        .count()
        .withColumn(
            "from_top", F.sum(count).over(set_window.orderBy(popularity.desc()))
        )
        .withColumn("size", F.sum(count).over(set_window))
        .groupBy("set_id", "size")
        .agg(*agg_exprs)
        .filter("cut_b > 1")
    )
    return lookup(
        with_popularity.filter(popularity > 1), set_stats, ["set_id"], "inner"
    )


def _join_on_prefixes(members: DataFrame) -> DataFrame:
    """Return one row per smaller set `a`, larger set `b` and member common to both prefixes.

    A member that appears in the prefixes of many smaller sets is split across multiple tasks.
    """
    prefix_counts = members.filter("popularity <= cut_a").groupBy("member").count()
    blocks = materialize(
        prefix_counts.select(
            "member", F.ceil(F.col("count") / _SETS_PER_BLOCK).alias("blocks")
        )
    )

    def select_prefixes(side: str, block: Column) -> DataFrame:
        prefixes = lookup(
            members.filter(f"popularity <= cut_{side}"), blocks, ["member"], "inner"
        )
        return prefixes.select(
            "member",
            block.alias("block"),
            F.col("set_id").alias(f"set_{side}"),
            F.col("size").alias(f"size_{side}"),
            f"cut_{side}",
            f"tail_{side}",
        )

    salted = select_prefixes("a", F.pmod(F.xxhash64("set_id"), "blocks"))
    replicated = select_prefixes(
        "b", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return salted.join(replicated, ["member", "block"]).filter(
        "size_a < size_b OR size_a = size_b AND set_a < set_b"
    )


def compute_pairwise_overlaps(memberships: DataFrame) -> DataFrame:
    """Count pairwise shared members among a few large sets, and how many joined each set first.

    `memberships` has one row per `set_id` and `member`, with an integer `since` column. The result
    has `set_a`, `set_b`, `shared`, `a_first` and `b_first`. For a self-pair, `shared` is the set size.

    Each task builds a member-by-set matrix and sums its columns, so output size depends on the
    number of set pairs rather than on how many members they share.
    """
    return (
        memberships.groupBy("member")
        .agg(F.collect_list(F.struct("set_id", "since")).alias("sets"))
        .select("sets")
        .mapInArrow(
            _count_overlaps,
            "set_a string, set_b string, shared long, a_first long, b_first long",
        )
        .groupBy("set_a", "set_b")
        .agg(*(F.sum(name).alias(name) for name in ("shared", "a_first", "b_first")))
    )


def _count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = batch["sets"].flatten()
        encoded_ids = entries.field("set_id").dictionary_encode()
        set_ids = np.array(encoded_ids.dictionary.to_pylist(), dtype=object)
        since_matrix = np.full((batch.num_rows, len(set_ids)), np.nan)
        indices = (
            batch["sets"].value_parent_indices().to_numpy(),
            encoded_ids.indices.to_numpy(),
        )
        since_matrix[indices] = entries.field("since").to_numpy()
        for col_index, set_id in enumerate(set_ids):
            members = since_matrix[~np.isnan(since_matrix[:, col_index])]
            since_diff = members - members[:, [col_index]]
            shared = (~np.isnan(since_diff)).sum(axis=0)
            overlaps = {
                "set_a": [set_id] * len(set_ids),
                "set_b": set_ids,
                "shared": shared,
                "a_first": (since_diff > 0).sum(axis=0),
                "b_first": (since_diff < 0).sum(axis=0),
            }
            yield pa.record_batch(overlaps).filter((shared > 0) & (set_ids >= set_id))
