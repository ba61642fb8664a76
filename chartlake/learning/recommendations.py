"""Recommend channels to comment authors using collaborative filtering.

The author-channel interaction matrix is factorized with implicit-feedback ALS (Hu, Koren and
Volinsky, 2008). Authors are clustered by their normalized factors (the `taste` column). Channels
are scored once per cluster, and each author gets the top channels they have not commented on. This
avoids an author-channel cross join, so the cost scales linearly with the number of interactions.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.analytics.audience import filter_attributed_comments
from chartlake.functions.numbers import floor_to
from chartlake.operators.calendar import collect_run_dates, filter_by_dates
from chartlake.operators.joins import lookup
from chartlake.operators.keys import with_row_numbers
from chartlake.scratch import materialize
from chartlake.tables import AUTHOR

_NUM_FACTORS = 48
# Confidence weight of an observed interaction relative to an unobserved one (ALS alpha).
_CONFIDENCE = 100.0
# Most authors have very few interactions, so their factors would otherwise overfit.
_REGULARISATION = 30.0
_ITERATIONS = 8
_RANKS_PER_PAGE = 16


def recommend(
    comments: DataFrame,
    count: int = 10,
    held_out_runs: int = 0,
    tastes: int = 256,
    seed: int = 7,
) -> DataFrame:
    """Recommend `count` new channels to each author who commented on at least two channels.

    The last `held_out_runs` runs are excluded from training. `tastes` is the number of clusters.
    """
    attributed_comments = filter_attributed_comments(comments)
    if held_out_runs:
        attributed_comments = filter_by_dates(
            attributed_comments, collect_run_dates(attributed_comments)[:-held_out_runs]
        )
    interactions = materialize(
        attributed_comments.select("author", "channel").distinct()
    )
    authors, channels = (
        with_row_numbers(
            interactions.groupBy(key_col).agg(F.count("*").alias("links")),
            "id",
            [key_col],
        )
        for key_col in ("author", "channel")
    )
    eligible_authors = authors.filter("links > 1")
    recommendations = interactions.limit(0).withColumn("pick_rank", F.lit(1))
    if not eligible_authors.isEmpty():
        author_factors, channel_factors = _factorize(
            interactions, authors, channels, seed
        )
        eligible_authors, centroids = _cluster_authors(
            eligible_authors.join(author_factors, "id"), tastes, seed
        )
        # Rank deep enough that `count` channels remain after excluding those the author visited.
        eligible_authors = eligible_authors.select(
            "author", "taste", (F.col("links") + count).alias("depth")
        )
        rank_limits = dict(eligible_authors.groupBy("taste").max("depth").collect())
        rankings = _rank_channels(
            channels.join(channel_factors, "id"), centroids, rank_limits
        )
        recommendations = _select_unvisited_channels(
            eligible_authors, interactions, rankings, count
        )
    return recommendations.selectExpr(
        f"author AS {AUTHOR}", "pick_rank", "channel AS channel_id"
    )


def _factorize(
    interactions: DataFrame, authors: DataFrame, channels: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the author and channel factors, each with `id` and `features` columns."""
    with_user_ids = materialize(
        lookup(interactions, authors.selectExpr("author", "id AS user"), ["author"])
    )
    user_item_pairs = lookup(
        with_user_ids, channels.selectExpr("channel", "id AS item"), ["channel"]
    )
    estimator = ALS(
        rank=_NUM_FACTORS,
        maxIter=_ITERATIONS,
        regParam=_REGULARISATION,
        implicitPrefs=True,
        alpha=_CONFIDENCE,
        seed=seed,
    ).setNumBlocks(interactions.sparkSession.sparkContext.defaultParallelism)
    model = estimator.fit(user_item_pairs.withColumn("rating", F.lit(1.0)))
    return model.userFactors, model.itemFactors


def _cluster_authors(
    authors: DataFrame, tastes: int, seed: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster normalized author factors and return the assignments (`taste`) and centroids."""
    vectors = authors.withColumn("features", array_to_vector("features"))
    unit_vectors = materialize(
        Normalizer(inputCol="features", outputCol="unit").transform(vectors)
    )
    estimator = KMeans(
        k=tastes, featuresCol="unit", predictionCol="taste", maxIter=_ITERATIONS
    )
    model = estimator.setSolver("row").setSeed(seed).fit(unit_vectors)
    assignments = model.transform(unit_vectors).select("author", "links", "taste")
    return materialize(assignments), np.array(model.clusterCenters())


def _rank_channels(
    channels: DataFrame, centroids: np.ndarray, rank_limits: Mapping[int, int]
) -> DataFrame:
    """Return each cluster's top channels up to its rank limit, with a zero-based rank in `place`.

    Ties are broken in favour of the channel with more distinct authors.
    """
    candidates = materialize(
        _score_candidate_channels(channels, centroids, rank_limits)
    )
    order_by = ["taste", F.desc("appeal"), F.desc("links"), "channel"]
    numbered_df = with_row_numbers(candidates, "number", order_by)
    cluster_offsets = numbered_df.groupBy("taste").agg(F.min("number").alias("start"))
    rank_limit = F.lit(
        [rank_limits.get(cluster, 0) for cluster in range(len(centroids))]
    )[F.col("taste")]
    ranked_df = numbered_df.join(F.broadcast(cluster_offsets), "taste").selectExpr(
        "taste", "channel", "number - start AS place"
    )
    return materialize(ranked_df.filter(F.col("place") < rank_limit))


def _score_candidate_channels(
    channels: DataFrame, centroids: np.ndarray, rank_limits: Mapping[int, int]
) -> DataFrame:
    """Score channels (`appeal`) per cluster (`taste`), pruning each Arrow batch to the rank limit.

    A channel cannot rank higher globally than within its batch, so no top result is pruned.
    """

    @F.arrow_udf("array<struct<taste: int, appeal: double>>")
    def score_batch(factors: pa.Array) -> pa.Array:
        scores = factors.flatten().to_numpy().reshape(-1, _NUM_FACTORS) @ centroids.T
        thresholds = np.full(len(centroids), np.inf)
        for cluster, rank_limit in rank_limits.items():
            cutoff_index = max(len(scores) - rank_limit, 0)
            thresholds[cluster] = np.partition(scores[:, cluster], cutoff_index)[
                cutoff_index
            ]
        row_indices, cluster_ids = np.nonzero(scores >= thresholds)
        fields = [cluster_ids.astype(np.int32), scores[row_indices, cluster_ids]]
        candidates = pa.StructArray.from_arrays(fields, ["taste", "appeal"])
        return pa.ListArray.from_arrays(
            np.searchsorted(row_indices, range(len(scores) + 1)), candidates
        )

    return channels.select("channel", "links", F.inline(score_batch("features")))


def _select_unvisited_channels(
    authors: DataFrame, interactions: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return each author's top `count` unvisited channels in their cluster, ranked by `pick_rank`.

    Unvisited ranks are computed before channels are joined in. The join key is a page of ranks, so
    most authors are shuffled as a single row and the resulting recommendations are never shuffled.
    """
    clustered_interactions = materialize(
        lookup(interactions, authors, ["author"], "inner")
    )
    visited_channels = lookup(
        clustered_interactions, rankings, ["taste", "channel"], "inner"
    ).filter("place < depth")
    visited_ranks = visited_channels.groupBy("author").agg(
        F.collect_list("place").alias("known")
    )
    candidate_ranks = F.sequence(F.lit(0), F.col("depth") - 1)
    unvisited_ranks = F.slice(
        F.array_except(candidate_ranks, F.coalesce("known", F.array())), 1, count
    )
    author_ranks = authors.join(visited_ranks, "author", "left").select(
        "author", "taste", unvisited_ranks.alias("free")
    )
    pages = F.array_distinct(F.transform("free", _page_start))
    recommendations = lookup(
        materialize(author_ranks).withColumn("page", F.explode(pages)),
        rankings.withColumn("page", _page_start(F.col("place"))),
        ["taste", "page"],
        "inner",
        where=F.array_contains("free", F.col("place")),
    )
    pick_rank = F.array_position("free", F.col("place")).cast("int")
    return recommendations.select("author", "channel", pick_rank.alias("pick_rank"))


def _page_start(place: Column) -> Column:
    return floor_to(place, _RANKS_PER_PAGE)
