"""Connected components for graphs with string or numeric node IDs.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), until every component is a star rooted at its minimum node ID. The edge count
never grows, and each iteration halves long chains. Edges are stored as (`high`, `low`) node pairs.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.operators.joins import lookup
from chartlake.scratch import materialize, temporary_folder

# Arrow batches hold 10,000 rows, so a task keeps at most one million edges in memory.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated `node` to its `component`, identified by its minimum node ID.

    `edges` has `source` and `target` columns. Direction, duplicates and self-loops are ignored.
    """
    endpoints = ("source", "target")
    pairs = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        pairs = materialize(
            _contract_within_partitions(pairs.filter("high > low")), temp_dir
        )
        while not _is_star_forest(pairs):
            for step in (_large_star, _small_star):
                pairs = materialize(_contract_within_partitions(step(pairs)), temp_dir)
        roots = pairs.select("low").distinct().select("low", "low")
        return materialize(pairs.toDF("node", "component").union(roots))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    return _with_min_neighbour(pairs, "low").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _with_min_neighbour(pairs, "high").select(
        high.alias("high"), F.col("lowest").alias("low")
    )


def _with_min_neighbour(pairs: DataFrame, endpoint: str) -> DataFrame:
    """Add the minimum neighbour of `endpoint` as `lowest`, or null if no neighbour is smaller."""
    min_neighbours = pairs.groupBy("high").agg(F.min("low")).toDF(endpoint, "lowest")
    return lookup(pairs, min_neighbours, [endpoint])


def _is_star_forest(pairs: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        pairs.unpivot([], ["high", "low"], "side", "node")
        .groupBy("node")
        .agg(
            (F.bool_or(F.col("side") == "high") & (F.count("*") > 1)).alias("unsettled")
        )
        .filter("unsettled")
        .isEmpty()
    )


def _contract_within_partitions(pairs: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars locally to reduce the number of iterations."""
    return pairs.distinct().mapInArrow(_build_local_stars, pairs.schema.toNullable())


def _build_local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = pa.chunked_array(
            [batch[side] for side in ("high", "low") for batch in chunk]
        )
        nodes = endpoints.unique().sort()
        edges = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        roots = local_connected_components(len(nodes), edges)
        stars = pa.record_batch({"high": nodes, "low": nodes.take(roots)})
        yield stars.filter(roots != np.arange(len(nodes)))


def local_connected_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Compute connected components in memory from a (2, n) array of 0-based node indices."""
    parents = np.arange(num_nodes)
    while (edges[0] != edges[1]).any():
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        edges = parents[edges]
    return parents
