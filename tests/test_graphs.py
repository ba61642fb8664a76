"""Test graph and set algorithms against brute-force Python implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from chartlake import scratch
from chartlake.operators import graph, overlap
from chartlake.operators.components import connected_components
from chartlake.operators.graph import bipartite_core, label_propagation, page_rank
from tests.support import to_multiset, table, values


def create_edges_df(spark, edges, columns=("source", "target", "weight")):
    return table(spark, **dict(zip(columns, zip(*edges))))


def create_memberships_df(spark, sets):
    pairs = [(set_id, member) for set_id, members in sets.items() for member in members]
    return create_edges_df(spark, pairs, ("set_id", "member"))


def test_page_rank_handles_dangling_and_isolated_nodes(spark):
    nodes = ["a", "b", "pool", "", "alone"]
    edges = [("a", "b", 3), ("a", "pool", 1), ("b", "a", 2), ("pool", "", 1)]
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(3):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        inflow = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in edges:
            inflow[target] += scores[source] * weight / out_weights[source]
        scores = {node: 0.15 / len(nodes) + 0.85 * inflow[node] for node in nodes}

    ranks_df = page_rank(
        table(spark, node=nodes), create_edges_df(spark, edges), iterations=3
    )
    assert dict(ranks_df.collect()) == pytest.approx(scores)


def test_label_propagation_separates_communities_joined_by_weak_edge(spark):
    strong_edges = [
        (a, b, 5) for community in ("abc", "xyz") for a, b in combinations(community, 2)
    ]
    labels_df = label_propagation(
        create_edges_df(spark, [*strong_edges, ("x", "c", 1), ("q", "p", 2)]), 3
    )
    assert values(labels_df) == to_multiset(*zip("abcxyzpq", "aaaxxxpp"))


def test_connected_components_handles_chain_hub_and_self_loop_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = [f"n{i:02}" for i in random.Random(1).sample(range(40), 40)]
    spokes = ["😀", "～", *(f"é{i}" for i in range(30))]
    edges = [
        *pairwise(chain),
        *((spoke, "😀😀") for spoke in spokes * 2),
        ("self", "self"),
    ]
    assert values(connected_components(create_edges_df(session, edges))) == to_multiset(
        *((node, "n00") for node in chain),
        *((node, "é0") for node in [*spokes, "😀😀"]),
    )


def test_bipartite_core_prunes_low_degree_nodes_iteratively(spark):
    core_edges = [(author, channel) for author in "ab" for channel in "XY"]
    tail_edges = [("a", "Z"), ("c", "Z"), ("c", "W"), ("d", "W")]
    edges_df = create_edges_df(spark, core_edges + tail_edges, ("author", "channel"))
    assert values(bipartite_core(edges_df, min_links=2)) == to_multiset(
        ("author", "a", 2, 3),
        ("author", "b", 2, 2),
        ("channel", "X", 2, 2),
        ("channel", "Y", 2, 2),
    )


def test_bipartite_core_prunes_chain_without_materializing_edges(spark, monkeypatch):
    core_edges = [(f"a{n}", f"C{m}") for n in range(30) for m in range(30)]
    chain_edges = [
        (f"a{29 + n}", f"C{29 + n + step}") for n in range(1, 5) for step in (-1, 0)
    ]
    row_counts = []
    original_materialize = scratch.materialize

    def materialize_spy(*args):
        materialized_df = original_materialize(*args)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (scratch, graph):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    result_df = bipartite_core(
        create_edges_df(spark, core_edges + chain_edges, ("author", "channel")),
        min_links=2,
    )
    assert values(result_df, "core_links") == to_multiset(*[30] * 60)
    assert max(row_counts) == 68


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"), [(3, Fraction(1, 20)), (1, Fraction(1, 3))]
)
def test_similar_sets_match_brute_force(spark, monkeypatch, min_shared, min_jaccard):
    monkeypatch.setattr(overlap, "_SETS_PER_BLOCK", 7)
    rng, members = random.Random(2), range(150)
    weights = [1 / (1 + member) for member in members]
    sets = {
        f"s{i:02}": set(rng.choices(members, weights, k=rng.choice([2, 5, 12, 200])))
        for i in range(60)
    }
    expected = [
        (a, b, len(sets[a]), len(sets[b]), shared)
        for a, b in combinations(sets, 2)
        if (shared := len(sets[a] & sets[b])) >= min_shared
        and shared >= min_jaccard * len(sets[a] | sets[b])
    ]
    result_df = overlap.find_similar_sets(
        create_memberships_df(spark, sets), min_shared, min_jaccard
    )
    assert expected and values(result_df) == to_multiset(*expected)


@pytest.mark.parametrize(("size", "bots"), [(4, 2), (40, 3)])
def test_members_common_to_all_sets_generate_no_candidate_pairs(spark, size, bots):
    """Apart from the bots, which are in every set, each of 4,000 sets shares one member with the next."""
    member_expr = f"""CASE WHEN place < {bots} THEN 'bot ' || place
        WHEN place < {bots + 2} THEN 'shared ' || (id + place) ELSE id || ' own ' || place END"""
    positions_df = spark.range(4000).selectExpr(
        "id", f"explode(sequence(0, {size - 1})) AS place"
    )
    memberships_df = positions_df.selectExpr(
        "string(id) AS set_id", f"{member_expr} AS member"
    )
    candidates_df = overlap._join_on_prefixes(
        overlap._split_prefix_suffix(memberships_df, 3, Fraction(1, 20))
    )
    assert candidates_df.count() == 3999


def test_pairwise_overlaps_count_members_seen_first_in_each_set(spark):
    memberships_df = table(
        spark,
        set_id=["A", "B", "A", "B", "A", "B", "C"],
        member=[1, 1, 2, 2, 3, 3, 4],
        since=[0, 5, 5, 5, 1, 9, 0],
    )
    assert values(overlap.compute_pairwise_overlaps(memberships_df)) == to_multiset(
        ("A", "B", 3, 2, 0),
        ("A", "A", 3, 0, 0),
        ("B", "B", 3, 0, 0),
        ("C", "C", 1, 0, 0),
    )
