"""Iterative graph algorithms built on joins and aggregations. Node IDs are strings.

Nodes and edges stay distributed throughout. High-degree nodes are salted, messages are combined
before each shuffle, and state is checkpointed to shared storage every few iterations, so losing an
executor only recomputes the iterations since the last checkpoint.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup
from chartlake.operators.skew import HotKeys
from chartlake.scratch import materialize, materialize_with_metric, temporary_folder
from chartlake.session import configured
from chartlake.sources.storage import Location

_STEPS_PER_WRITE = 7

# PageRank adds a virtual pool node. Real node IDs are prefixed so they cannot collide with it.
_POOL = "pool"
_NODE_PREFIX = "#"


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank `score` per `node` from (`source`, `target`, `weight`) edges.

    Uniformly redistributed score (from teleportation and dangling nodes) is held by a virtual pool
    node. Each iteration is therefore a single join and sum, with no global aggregate.
    """
    spark = nodes.sparkSession
    teleport = F.when(F.col("target") == _POOL, 1 - damping).otherwise(0.0)
    new_score = (F.sum(F.col("score") * F.col("share")) + teleport).alias("score")

    with temporary_folder(spark, "page-rank") as temp_dir:
        send = _make_message_sender(
            materialize(_compute_transition_weights(nodes, edges, damping), temp_dir)
        )

        def update_scores(scores: DataFrame) -> DataFrame:
            return send(scores).groupBy("target").agg(new_score).toDF("source", "score")

        # All score starts in the pool, so one extra iteration initializes the nodes uniformly.
        initial = spark.range(1).select(
            F.lit(_POOL).alias("source"), F.lit(1.0).alias("score")
        )
        scores = _run_iterations(update_scores, initial, iterations + 1, temp_dir)
    node = F.substr("source", F.lit(len(_NODE_PREFIX) + 1))
    return scores.filter(F.col("source") != _POOL).select(node.alias("node"), "score")


def _compute_transition_weights(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the `share` of its score that each `source` sends to each `target` per iteration."""

    def add_prefix(col_name: str) -> Column:
        return F.concat(F.lit(_NODE_PREFIX), col_name)

    edges = edges.withColumns(
        {endpoint: add_prefix(endpoint) for endpoint in ("source", "target")}
    )
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    edge_transitions = lookup(edges, out_weights, ["source"]).select(
        "source", "target", (damping * F.col("weight") / F.col("total")).alias("share")
    )
    uniform = F.lit(1 / max(nodes.count(), 1))
    transitions = edge_transitions.union(
        nodes.select(F.lit(_POOL), add_prefix("node"), uniform)
    )

    # Score sent to a dangling node is credited to the pool at once, ready for the next iteration.
    dangling_share = F.when(
        F.col("total").isNull(), damping * F.col("share")
    ).otherwise(0.0)
    pool_transitions = (
        lookup(
            transitions, out_weights.withColumnRenamed("source", "target"), ["target"]
        )
        .groupBy("source")
        .agg(F.lit(_POOL).alias("target"), F.sum(dangling_share).alias("share"))
        .filter((F.col("share") > 0) | (F.col("source") == _POOL))
    )
    return transitions.union(pool_transitions)


def label_propagation(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Assign a `label` to each `node` in `edges` by synchronous, undirected label propagation.

    Neighbours vote with their edge weight. Each node also votes for its own label with its maximum
    edge weight, which prevents labels from oscillating between pairs. The smallest label wins ties.
    """
    symmetric_edges = edges.select("source", "target", "weight").union(
        edges.select("target", "source", "weight")
    )
    neighbours = symmetric_edges.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")
    )
    self_loops = neighbours.groupBy("source").agg(
        F.col("source").alias("target"), F.max("weight")
    )
    votes = F.sum("weight").alias("votes")
    top_label = F.min(F.struct(-F.col("votes"), "label"))["label"]

    with temporary_folder(edges.sparkSession, "labels") as temp_dir:
        voting_edges = materialize(neighbours.union(self_loops), temp_dir)
        send = _make_message_sender(voting_edges)

        def update_labels(labels: DataFrame) -> DataFrame:
            vote_totals = send(labels).groupBy("target", "label").agg(votes)
            return vote_totals.groupBy("target").agg(top_label).toDF("source", "label")

        initial = voting_edges.filter("source = target").selectExpr(
            "source", "source AS label"
        )
        return _run_iterations(update_labels, initial, iterations, temp_dir).toDF(
            "node", "label"
        )


def bipartite_core(edges: DataFrame, min_links: int) -> DataFrame:
    """Compute the k-core: the largest subgraph in which every node has at least `min_links` edges.

    `edges` is a materialized table of distinct rows with one column per side of the graph. The
    result has each node's `side`, ID (`member`), core degree (`core_links`) and total degree
    (`all_links`).

    Nodes below the minimum degree are pruned until none remain. The edges are never rewritten: each
    iteration looks up the edges of the newly pruned nodes and decrements their neighbours' degrees.
    """
    left, right = edges.columns
    stack_expr = f"stack(2, '{left}', {left}, '{right}', {right}, '{right}', {right}, '{left}', {left})"
    symmetric_edges = edges.selectExpr(
        f"{stack_expr} AS (side, member, partner_side, partner)"
    )
    keys = ["side", "member"]
    is_prunable = F.col("core_links") < min_links
    nodes = symmetric_edges.groupBy(*keys).agg(
        F.count("*").alias("core_links"), F.count("*").alias("all_links")
    )
    hot_keys = HotKeys.find(symmetric_edges, keys)
    with ExitStack() as cleanup:
        while True:
            # Delete the previous iteration's tables once the current degrees are materialized.
            with cleanup.pop_all():
                temp_dir = cleanup.enter_context(
                    temporary_folder(edges.sparkSession, "core")
                )
                nodes, can_prune = materialize_with_metric(
                    nodes, F.bool_or(is_prunable), temp_dir
                )
            if not can_prune:
                return materialize(nodes)
            pruned_nodes = materialize(
                nodes.filter(is_prunable).select(*keys), temp_dir
            )
            degree_decrements = (
                lookup(symmetric_edges, pruned_nodes, keys, "semi", hot=hot_keys)
                .groupBy(
                    F.col("partner_side").alias("side"),
                    F.col("partner").alias("member"),
                )
                .count()
            )
            new_degree = F.col("core_links") - F.coalesce("count", F.lit(0))
            remaining_nodes = nodes.filter(~is_prunable).join(
                degree_decrements, keys, "left"
            )
            nodes = remaining_nodes.withColumn("core_links", new_degree).drop("count")


def _make_message_sender(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins each edge to the state of its `source` node.

    Hot keys are detected once. The edges are shuffled once per checkpoint interval, and a shuffle
    hash join avoids re-sorting them in every iteration.
    """
    hot_keys = HotKeys.find(edges, ["source"])
    return lambda state: lookup(
        edges, state.hint("shuffle_hash"), ["source"], "inner", hot=hot_keys
    )


def _run_iterations(
    step: Callable[[DataFrame], DataFrame],
    state: DataFrame,
    iterations: int,
    temp_dir: Location,
) -> DataFrame:
    """Apply `step` to `state` repeatedly. Only the final state is written outside `temp_dir`."""
    # Omit the stage ID from class names so all iterations generate the same code, compiled once.
    with configured(state.sparkSession, "spark.sql.codegen.useIdInClassName", "false"):
        for iteration in range(iterations):
            if iteration and iteration % _STEPS_PER_WRITE == 0:
                state = materialize(state, temp_dir)
            state = step(state)
        return materialize(state)
