"""Build the initial regions for the recursive join using prefix filtering.

A pivot can separate sets only if it overlaps them by more than the radius, which is possible for
fewer than five unrelated sets. A corpus therefore needs about as many pivots as it has groups, far
too many to compare with every set. Instead, each set finds its initial pivots through its rarest
shingles. No similar pair is missed: under any global ordering of shingles, two sets with disjoint
prefixes cannot reach the similarity threshold (Chaudhuri et al., "A Primitive Operator for
Similarity Joins in Data Cleaning", 2006).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm import ragged
from chartlake.llm.batches import add_computed_columns
from chartlake.llm.jaccard.shingles import Similarity, compute_shingle_sets
from chartlake.operators.joins import lookup
from chartlake.scratch import materialize
from chartlake.sources.storage import Location

# The fraction of shingles sampled for the private shingle count, as a multiple of the radius.
_WITNESS_MARGIN = 1.45


def count_private_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `private`, a lower bound on the number of shingles unique to each `text_hash`.

    Most texts have too many private shingles to match anything, and a sample is enough to prove it.
    Only shingles in the lowest hash range are counted, across all texts. Any text that the sample
    cannot rule out stays in the join.
    """
    sample_fraction = min(1.0, _WITNESS_MARGIN * similarity.radius)
    max_hash = min(int(sample_fraction * 2**64) - 2**63, 2**63 - 1)

    def sample_shingles(batch: pa.Array) -> dict:
        sets = compute_shingle_sets(batch, similarity.words)
        return {"witnesses": [shingles[shingles <= max_hash] for shingles in sets]}

    return (
        add_computed_columns(
            texts, F.col("text"), sample_shingles, "witnesses array<long>"
        )
        .select("text_hash", F.explode("witnesses").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("text_hash").alias("text_hash"),
            F.max("text_hash").alias("last_holder"),
        )
        .filter("text_hash = last_holder")
        .groupBy("text_hash")
        .agg(F.count("*").alias("private"))
    )


def seed_regions(
    sets: DataFrame, similarity: Similarity, scratch: Location
) -> DataFrame:
    """Assign materialized sets to regions so that every similar pair shares at least one region.

    `sets` has `set_id`, `size` and `shingles`; the result adds `region`, the id of a pivot. Among
    the sets with a given shingle in their prefix, the one with the highest centrality is the pivot.
    Near duplicates thus cluster around a few pivots, while common boilerplate forms no cluster.

    The rank of the rarest shingle that two sets share bounds the size of their intersection
    (positional filtering; Xiao et al., 2008). A set is a `host` of a region if that bound allows a
    match with a set of its own size. The smaller set of every similar pair is a host, so a set
    too large to match even the smallest host is excluded.
    """

    def can_match_size(size_col: str) -> Column:
        return similarity.reached(
            F.col("rank"), F.col("size") + F.col(size_col) - F.col("rank")
        )

    prefixes = _select_prefix_shingles(sets, similarity, scratch).withColumn(
        "host", can_match_size("size")
    )
    prefixes = materialize(prefixes, scratch)
    pivots = (
        prefixes.groupBy("shingle")
        .agg(
            F.max(F.struct("centrality", "set_id"))["set_id"].alias("region"),
            F.count("*").alias("holders"),
            F.min(F.when(F.col("host"), F.col("size"))).alias("smallest_host"),
        )
        .filter("holders > 1")
    )
    return (
        lookup(prefixes, pivots, ["shingle"], "inner")
        .filter(can_match_size("smallest_host"))
        .groupBy("region", "set_id")
        .agg(F.bool_or("host").alias("host"))
        .join(sets.select("set_id", "size", "shingles"), "set_id")
    )


def _select_prefix_shingles(
    sets: DataFrame, similarity: Similarity, scratch: Location
) -> DataFrame:
    """Select each set's prefix: its rarest shared shingles, at least one of which any match must contain.

    `rank` starts at a set's most frequent shingle. `centrality` is the fraction of its shingles that
    also occur in other sets.
    """

    def unpack(packed: pa.Array) -> dict:
        shingles, offsets = ragged.from_binary(packed, np.int64)
        return {"shingles": pa.LargeListArray.from_arrays(offsets, shingles)}

    unpacked = add_computed_columns(
        sets, F.col("shingles"), unpack, "shingles array<long>"
    )
    postings = unpacked.select("set_id", "size", F.explode("shingles").alias("shingle"))
    postings = materialize(postings, scratch)
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    rank_window = Window.partitionBy("set_id").orderBy(F.desc("count"), "shingle")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        lookup(postings, frequencies, ["shingle"], "inner")
        .withColumns(
            {
                "rank": F.row_number().over(rank_window).cast("long"),
                "centrality": F.count("*").over(full_window) / F.col("size"),
            }
        )
        .filter(similarity.reached(F.col("rank"), F.col("size")))
        .select("set_id", "size", "shingle", "rank", "centrality")
    )
