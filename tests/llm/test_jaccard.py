import re
import string
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chartlake.llm import plans, ragged
from chartlake.llm.jaccard import regions, voronoi
from chartlake.llm.jaccard.join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from chartlake.llm.jaccard.regions import TaskLimits, join_regions
from chartlake.llm.jaccard.shingles import (
    Sets,
    Similarity,
    overlaps,
    compute_shingle_sets,
)
from chartlake.llm.jaccard.voronoi import RegionJoin
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    with_extra_columns,
)


def shingles(text, n=5):
    lower = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} - {()}


def all_links(texts, min_percent=80, n=5):
    sets = [shingles(text, n) for text in texts]
    return {
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if (intersection_size := len(left & right))
        and 100 * intersection_size
        >= min_percent * (len(left) + len(right) - intersection_size)
    }


def components(num_nodes, edges):
    groups = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            for node in merged:
                groups[node] = merged
    return [min(group) for group in groups]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def generate_near_duplicates():
    """Generate tight and loose clusters, a long chain, exact duplicates and partial overlaps."""
    rng = Random(8)
    chain_words = generate_text(1, 700).split()
    texts = [
        apply_random_edits(generate_text(2, 100), rng.randrange(5), rng)
        for _ in range(120)
    ]
    texts += [
        apply_random_edits(generate_text(10 + n // 6, 60), rng.randrange(3), rng)
        for n in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 600, 5)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(100 + n, rng.randrange(30))}"
        for n in range(60)
    ]
    rng.shuffle(texts)
    return texts


def build_shingle_sets(texts):
    shingle_hashes = compute_shingle_sets(pa.array(texts), 5)
    offsets = ragged.offsets_of(list(map(len, shingle_hashes)))
    return Sets(np.arange(len(texts)), np.concatenate(shingle_hashes), offsets)


def normalize_pairs(pairs):
    return {tuple(sorted(pair)) for pair in pairs}


def test_overlaps_match_python_set_operations():
    texts = generate_near_duplicates()
    intersection, union = overlaps(
        build_shingle_sets(texts)[:200], build_shingle_sets(texts)
    )
    sets = list(map(shingles, texts))
    assert intersection.tolist() == [
        [len(left & right) for right in sets] for left in sets[:200]
    ]
    assert union.tolist() == [
        [len(left | right) for right in sets] for left in sets[:200]
    ]


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_every_similar_pair_shares_a_voronoi_cell(percent):
    texts = generate_near_duplicates()
    sets = build_shingle_sets(texts)
    cells = (
        RegionJoin(Similarity(percent), spanning=False).divide(sets, sets[:40]).cells
    )
    assert all((cells[i] & cells[j]).any() for i, j in all_links(texts, percent))


@pytest.mark.parametrize("pivots", [2, 8, 30])
def test_in_memory_region_join_matches_brute_force(pivots):
    texts = generate_near_duplicates()
    expected = all_links(texts)
    actual = RegionJoin(Similarity(), False, pivots).join(build_shingle_sets(texts))
    assert normalize_pairs(actual.T.tolist()) == expected
    spanning_edges = normalize_pairs(
        RegionJoin(Similarity(), True, pivots)
        .join(build_shingle_sets(texts))
        .T.tolist()
    )
    assert components(len(texts), spanning_edges) == components(len(texts), expected)


@pytest.mark.parametrize(
    ("clusters", "spanning", "most"), [(1, True, 0.02), (4, False, 0.4)]
)
def test_pivots_prune_most_comparisons(monkeypatch, clusters, spanning, most):
    comparison_counts, rng = [], Random(9)

    def spy_overlaps(left, right):
        comparison_counts.append(len(left) * len(right))
        return overlaps(left, right)

    monkeypatch.setattr(voronoi, "overlaps", spy_overlaps)
    sets = build_shingle_sets(
        [
            apply_random_edits(generate_text(n % clusters, 200), 1, rng)
            for n in range(800)
        ]
    )
    RegionJoin(Similarity(), spanning).join(sets)
    assert sum(comparison_counts) < most * 800**2


@pytest.mark.parametrize("spanning", [False, True])
def test_oversized_region_is_split_across_tasks(shuffling_spark, place, spanning):
    rng = Random(10)
    texts = [
        apply_random_edits(generate_text(n % 3, 80), rng.randrange(4), rng)
        for n in range(240)
    ]
    sets = compute_shingle_sets(pa.array(texts), 5)
    members_df = shuffling_spark.createDataFrame(
        [(0, n, len(hashes), hashes.tobytes(), True) for n, hashes in enumerate(sets)],
        "region long, set_id long, size long, shingles binary, host boolean",
    )
    edges_df = join_regions(
        members_df, RegionJoin(Similarity(), spanning), TaskLimits(sets=40), place
    )
    actual = normalize_pairs(edges_df.collect())
    expected = all_links(texts)
    assert spanning or actual == expected
    assert components(240, actual) == components(240, expected)


@pytest.mark.parametrize(("own_words", "groups"), [(1, 1), (15, 6001)])
def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(
    shuffling_spark, monkeypatch, own_words, groups
):
    """The texts are all similar or all just below the threshold. A shorter copy could match any."""
    boilerplate = generate_text(5, 90)
    tiled_row_counts = []
    compare_tiles = regions._compare_tiles

    def spy_compare_tiles(members_df, region_join):
        tiled_row_counts.append(members_df.count())
        return compare_tiles(members_df, region_join)

    monkeypatch.setattr(regions, "_compare_tiles", spy_compare_tiles)
    texts = [
        f"{boilerplate} {n} {generate_text(1000 + n, own_words - 1)}"
        for n in range(6000)
    ]
    df = documents(
        shuffling_spark, list(enumerate([*texts, boilerplate.split(maxsplit=9)[-1]]))
    )
    assert find_similar_groups(df).select("component_id").distinct().count() == groups
    assert sum(tiled_row_counts) == 0


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "A B C D E F G H I"),
        (3, "k l m n o p q"),
        (4, "k l m n o p q r"),
        (5, "É x"),
        (6, "é x"),
        (7, "é\tX "),
        (8, ""),
        (9, None),
    ]
    actual = sorted(find_similar_groups(documents(spark, rows)).collect())
    assert [row.n_shingles for row in actual] == [4, 5, 3, 4, 1, 1, 1, 0, 0]
    assert [row.component_id for row in actual] == [1, 1, 3, 4, 5, 6, 6, 8, 9]


@pytest.mark.parametrize(
    "limits", [TaskLimits(), TaskLimits(sets=25), TaskLimits(shingles=150)]
)
def test_groups_match_brute_force(shuffling_spark, limits):
    texts = generate_near_duplicates()
    actual_df = find_similar_groups(
        documents(shuffling_spark, list(enumerate(texts))), limits=limits
    )
    expected = components(len(texts), all_links(texts))
    assert sorted(map(tuple, actual_df.collect())) == [
        (n, len(shingles(text)), expected[n], expected.count(expected[n]))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(min_percent=30, words=3)]
)
def test_equivalence_classes_and_edges_represent_all_similar_pairs(spark, similarity):
    texts = generate_near_duplicates()
    classes_df, edges_df = find_similar_pairs(
        documents(spark, list(enumerate(texts))), similarity
    )
    class_by_doc_id = {row.doc_id: row.class_id for row in classes_df.collect()}
    expected = all_links(texts, similarity.min_percent, similarity.words)
    class_pairs = normalize_pairs(
        (class_by_doc_id[i], class_by_doc_id[j]) for i, j in expected
    )
    assert sorted(map(tuple, edges_df.collect())) == sorted(
        (i, j) for i, j in class_pairs if i != j
    )
    sets = [shingles(text, similarity.words) for text in texts]
    assert class_by_doc_id == {
        n: sets.index(shingle_set) for n, shingle_set in enumerate(sets)
    }


def test_edge_case_rows(shuffling_spark):
    rows = [*EDGE_CASE_ROWS, (50, EDGE_CASE_ROWS[9][1] + " and more"), (51, "NO ID")]
    df = with_extra_columns(
        documents(shuffling_spark, rows), "digest", "group", "row_key"
    )
    actual = find_similar_groups(df).select("doc_id", "component_id").collect()
    component_roots = [(doc_id, doc_id) for doc_id in [*range(10), None, -7, 3, 3]]
    assert sort_rows(actual) == sort_rows(
        [*component_roots, (50, 9), (51, 51), (None, 51)]
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = set(rows) - {(None, "no id"), rows[-2]}
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        expected
    )


def test_empty_input(spark):
    assert find_similar_groups(documents(spark, [])).isEmpty()
    assert all(df.isEmpty() for df in find_similar_pairs(documents(spark, [])))


def test_plan_matches_brute_force(spark, sample_dir, sample_documents):
    texts = [row.text for row in sample_documents.orderBy("doc_id").collect()]
    actual = sorted(plans.report_near_duplicate_groups(spark, sample_dir).collect())
    assert [row.component_id for row in actual] == components(
        len(texts), all_links(texts)
    )
