"""Find similar document pairs, group them into connected components and drop near duplicates.

Documents with identical shingle sets form an equivalence class, which enters the join only once.
Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.

In every function, a null or blank text has an empty set and matches nothing, and long texts are
never truncated. Duplicate rows belong to one class. Null ids sort last, and a hash of the text
breaks ties between equal ids. Columns other than `doc_id` and `text` do not affect matching, and
empty input returns no rows.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import add_computed_columns
from chartlake.llm.documents import select_id_and_text, filter_by_row_keys, row_key
from chartlake.llm.jaccard.regions import TaskLimits, join_regions
from chartlake.llm.jaccard.seeding import count_private_shingles, seed_regions
from chartlake.llm.jaccard.shingles import Similarity, compute_shingle_sets
from chartlake.llm.jaccard.voronoi import RegionJoin
from chartlake.operators.components import connected_components
from chartlake.operators.joins import lookup
from chartlake.operators.ranking import first_row_per_group, ascending_nulls_last
from chartlake.scratch import materialize, temporary_folder
from chartlake.sources.storage import Location


class SimilarityJoinResult(NamedTuple):
    """The complete join result, with identical sets grouped into classes instead of listed as pairs.

    `classes` has one row per document: `doc_id`, `n_shingles` and `class_id`, the smallest id with
    the same set. `links` has one row per pair of similar classes: `left_id` and `right_id`, in
    ascending order.
    """

    classes: DataFrame
    links: DataFrame


def find_similar_pairs(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    limits: TaskLimits = TaskLimits(),
) -> SimilarityJoinResult:
    """Find all similar pairs of distinct shingle sets.

    Large groups of near duplicates produce many pairs; see `find_similar_groups`.
    """
    with _run_similarity_join(
        documents, RegionJoin(similarity, spanning=False), limits
    ) as joined:
        classes = materialize(_with_min_id(joined.rows, "digest", "class_id"))
        class_ids = (
            classes.select("digest", "class_id").distinct().join(joined.sets, "digest")
        )
        endpoints = F.least("source", "target"), F.greatest("source", "target")
        links = joined.links.select(*endpoints).toDF("source", "target").distinct()
        for endpoint in ("source", "target"):
            id_mapping = class_ids.select(
                F.col("set_id").alias(endpoint),
                F.col("class_id").alias(f"{endpoint}_id"),
            )
            links = lookup(materialize(links, joined.scratch), id_mapping, [endpoint])
        left = F.least("source_id", "target_id")
        right = F.when(F.col("source_id") == left, F.col("target_id")).otherwise(
            F.col("source_id")
        )
        return SimilarityJoinResult(
            classes.select("doc_id", "n_shingles", "class_id"),
            materialize(links.select(left.alias("left_id"), right.alias("right_id"))),
        )


def find_similar_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `group_size` for each document.

    A group is a connected component of the similarity graph, identified by its smallest id.
    """
    grouped = _with_min_id(
        _assign_groups(documents, similarity, limits), "group", "component_id"
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "group_size")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    grouped = _assign_groups(documents, similarity, limits)
    return filter_by_row_keys(
        documents,
        first_row_per_group(
            grouped, ["group"], ascending_nulls_last("doc_id", "row_key")
        ),
    )


class _JoinTables(NamedTuple):
    """Intermediate tables of the join.

    `rows` maps each document to its `digest`, and `sets` maps each candidate digest to the `set_id`
    used in `links`.
    """

    rows: DataFrame
    sets: DataFrame
    links: DataFrame
    scratch: Location


@contextmanager
def _run_similarity_join(
    documents: DataFrame, join: RegionJoin, limits: TaskLimits
) -> Iterator[_JoinTables]:
    with temporary_folder(documents.sparkSession, "jaccard") as scratch:
        texts = select_id_and_text(documents).withColumn(
            "text_hash", F.xxhash64("text")
        )
        fingerprints = materialize(
            _compute_fingerprints(texts, join.similarity), scratch
        )
        candidate_keys = _select_candidate_keys(
            fingerprints,
            count_private_shingles(texts, join.similarity),
            join.similarity,
        )
        candidates = filter_by_row_keys(texts, materialize(candidate_keys, scratch))
        sets = materialize(_build_sets_with_ids(candidates, join.similarity), scratch)
        members = materialize(seed_regions(sets, join.similarity, scratch), scratch)
        links = join_regions(members, join, limits, scratch)
        yield _JoinTables(fingerprints, sets.select("set_id", "digest"), links, scratch)


def _compute_shingle_columns(similarity: Similarity, texts: pa.Array) -> dict:
    sets = compute_shingle_sets(texts, similarity.words)
    packed = [shingles.tobytes() for shingles in sets]
    digests = list(map(xxhash.xxh3_128_hexdigest, packed))
    return {"size": list(map(len, sets)), "shingles": packed, "digest": digests}


def _compute_fingerprints(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each set's size and `digest`. Empty sets use the row key so they do not match each other."""
    compute_columns = partial(_compute_shingle_columns, similarity)
    digest = F.when(F.col("size") > 0, F.col("digest")).otherwise(row_key())
    return add_computed_columns(
        texts, F.col("text"), compute_columns, "size long, digest string"
    ).select(
        "doc_id",
        "text_hash",
        row_key().alias("row_key"),
        F.col("size").alias("n_shingles"),
        digest.alias("digest"),
    )


def _build_sets_with_ids(texts: DataFrame, similarity: Similarity) -> DataFrame:
    compute_columns = partial(_compute_shingle_columns, similarity)
    sets = add_computed_columns(
        texts,
        F.col("text"),
        compute_columns,
        "size long, digest string, shingles binary",
    )
    set_id = F.monotonically_increasing_id().alias("set_id")
    return sets.select(set_id, "digest", "size", "shingles")


def _select_candidate_keys(
    fingerprints: DataFrame, private_counts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return one `row_key` per set, pruning sets with too many private shingles to have a match.

    If different texts collide on `text_hash`, their counts are unreliable and not used for pruning.
    """
    unmatchable = (
        fingerprints.groupBy("text_hash")
        .agg(
            F.max("n_shingles").alias("size"),
            (F.min("digest") == F.max("digest")).alias("sure"),
        )
        .join(private_counts, "text_hash")
        .filter(
            F.col("sure")
            & ~similarity.reached(F.col("size") - F.col("private"), F.col("size"))
        )
    )
    representatives = first_row_per_group(
        fingerprints.filter("n_shingles > 0"), ["digest"], ["row_key"]
    )
    return representatives.join(unmatchable, "text_hash", "anti").select("row_key")


def _assign_groups(
    documents: DataFrame, similarity: Similarity, limits: TaskLimits
) -> DataFrame:
    """Return each document's `doc_id`, `row_key`, `n_shingles` and string `group` key."""
    with _run_similarity_join(
        documents, RegionJoin(similarity, spanning=True), limits
    ) as joined:
        components = connected_components(joined.links).withColumnRenamed(
            "node", "set_id"
        )
        with_components = lookup(
            joined.rows, joined.sets.join(components, "set_id"), ["digest"]
        )
        group = F.coalesce(F.concat(F.lit("#"), "component"), "digest").alias("group")
        return materialize(
            with_components.select("doc_id", "row_key", "n_shingles", group)
        )


def _with_min_id(df: DataFrame, key: str, output_col: str) -> DataFrame:
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias(output_col), F.count("*").alias("group_size")
    )
    return lookup(df, groups, [key])
