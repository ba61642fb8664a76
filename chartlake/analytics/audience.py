"""Audience overlap and graph analytics for channels linked by their commenters."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.analytics.comments import filter_timestamped_comments
from chartlake.operators.graph import bipartite_core, label_propagation, page_rank
from chartlake.operators.joins import with_group_size
from chartlake.operators.ordered import with_lag
from chartlake.operators.overlap import find_similar_sets
from chartlake.scratch import materialize
from chartlake.tables import AUTHOR


def filter_attributed_comments(comments: DataFrame) -> DataFrame:
    """Keep comments with a known author and channel, renamed to `author` and `channel`."""
    return (
        comments.filter(F.col(AUTHOR) != "")
        .dropna(subset=["content_channel_id"])
        .withColumnsRenamed({AUTHOR: "author", "content_channel_id": "channel"})
    )


def compute_audience_overlap(
    comments: DataFrame, min_shared: int = 3, min_jaccard: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Return channel pairs whose exact commenter overlap meets `min_shared` and `min_jaccard`."""
    audiences = _materialize_author_channels(comments).toDF("member", "set_id")
    shared_count = F.col("shared")
    return find_similar_sets(audiences, min_shared, min_jaccard).select(
        F.col("set_a").alias("channel_a"),
        F.col("set_b").alias("channel_b"),
        F.col("size_a").alias("authors_a"),
        F.col("size_b").alias("authors_b"),
        shared_count.alias("shared_authors"),
        (shared_count / (F.col("size_a") + F.col("size_b") - shared_count)).alias(
            "jaccard"
        ),
    )


def compute_audience_k_core(comments: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the k-core of the bipartite author-channel graph, where k is `min_degree`."""
    core = bipartite_core(_materialize_author_channels(comments), min_degree)
    return core.withColumnsRenamed({"side": "member_kind", "member": "member_id"})


def compute_channel_pagerank(comments: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each channel's PageRank and weighted in-degree in the commenter transition graph."""
    nodes, edges = _build_channel_graph(comments)
    in_degrees = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("arrivals")
    )
    return (
        page_rank(nodes, edges, iterations)
        .join(in_degrees, "node", "left")
        .fillna(0, ["arrivals"])
        .withColumnRenamed("node", "channel_id")
    )


def detect_channel_communities(comments: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities in the commenter transition graph, each labeled by a member channel."""
    nodes, edges = _build_channel_graph(comments)
    communities = nodes.join(
        label_propagation(edges, iterations), "node", "left"
    ).select(
        F.col("node").alias("channel_id"),
        F.coalesce("label", "node").alias("community"),
    )
    return with_group_size(communities, "community", "community_size")


def _materialize_author_channels(comments: DataFrame) -> DataFrame:
    """Materialize the distinct (author, channel) pairs."""
    return materialize(
        filter_attributed_comments(comments).select("author", "channel").distinct()
    )


def _build_channel_graph(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the channel nodes and weighted edges of the commenter transition graph.

    A weight counts how often an author commented on the source channel and next on the target.
    """
    events = (
        filter_timestamped_comments(comments)
        .dropna(subset=["comment_id", "content_channel_id"])
        .select(
            AUTHOR, "instant", "comment_id", F.col("content_channel_id").alias("target")
        )
    )
    transitions = with_lag(
        events, "source", "target", [AUTHOR], ["instant", "comment_id"]
    )
    edges = materialize(
        transitions.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    nodes = edges.select(F.col("target").alias("node")).distinct()
    return nodes, edges.filter(F.col("source") != F.col("target"))
