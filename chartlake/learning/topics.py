"""Extract topics from comments using spherical k-means (Dhillon and Modha, 2001).

Individual comments are too short for topic modelling, so each video's comments form one document.
Words are deduplicated per video so that copy-pasted text does not form its own topic. Videos with
similar words are clustered into a topic. A word's topic distribution is proportional to its usage
rate in each cluster, and a video's topic distribution is the weighted average over its words.

The vocabulary size is not capped: clustering uses feature hashing, and per-word statistics stay in
a distributed table.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.functions.nested import named_struct
from chartlake.functions.text import words
from chartlake.operators.joins import lookup, with_group_size
from chartlake.operators.ranking import top_n_per_group
from chartlake.operators.sizes import repartition_for_parsing
from chartlake.scratch import materialize, materialize_with_metric
from chartlake.tables import COMMENT_TEXT

_HASH_BUCKETS = 1 << 16
_FULL_WEIGHT_WORD_LENGTH = 8
_WORDS_PER_TOPIC = 8
_MAX_ITERATIONS = 12
_VECTOR_SCHEMA = StructType().add("video_id", "string").add("features", VectorUDT())


def extract_video_topics(
    comments: DataFrame, topics: int = 12, length_power: float = 1.5, seed: int = 7
) -> DataFrame:
    """Return one row per commented video and `topic`, with its `share` and top `topic_words`.

    Word weight decreases with document frequency. In a multilingual corpus that is not enough:
    even stop words are rare overall and would cluster videos by language. Stop words are short, so
    weight also scales with word length raised to `length_power`. Use 0 for a single language.

    Each video's shares sum to 1 and are uniform only if its comments contain no words. Fewer
    topics than requested are returned if there are too few distinct videos.
    """
    video_words = materialize(
        repartition_for_parsing(comments)
        .dropna(subset=["video_id"])
        .select("video_id", F.explode(words(F.col(COMMENT_TEXT))).alias("word"))
        .distinct()
    )
    videos, video_count = materialize_with_metric(
        comments.select("video_id").dropna().distinct(), F.count("*")
    )
    if video_words.isEmpty():
        return videos.selectExpr(
            "video_id", "0 AS topic", "1D AS share", "'' AS topic_words"
        )
    rarity = 1 - F.col("users") / (video_count + 1)
    weight = (
        rarity
        * F.least(F.length("word"), F.lit(_FULL_WEIGHT_WORD_LENGTH)) ** length_power
    )
    weighted_words = materialize(
        with_group_size(video_words, "word", "users").withColumn("weight", weight)
    )
    word_rates, num_topics = _compute_word_usage_rates(
        weighted_words, _cluster_videos(weighted_words, topics, seed)
    )
    topic_distributions = videos.join(
        _compute_topic_shares(weighted_words, word_rates, num_topics),
        "video_id",
        "left",
    )
    shares = F.coalesce("shares", F.lit([1 / num_topics] * num_topics))
    return topic_distributions.select(
        "video_id", F.posexplode(shares).alias("topic", "share")
    ).withColumn(
        "topic_words",
        F.get(F.lit(_build_topic_labels(word_rates, num_topics)), "topic"),
    )


def _cluster_videos(weighted_words: DataFrame, topics: int, seed: int) -> DataFrame:
    """Assign a `cluster` to each video with at least one word."""
    entries = F.sort_array(F.collect_list(F.struct("bucket", "weight")))
    sparse_vector = named_struct(
        type=F.lit(0).cast("tinyint"),
        size=F.lit(_HASH_BUCKETS),
        indices=entries["bucket"],
        values=entries["weight"],
    )
    vectors = materialize(
        weighted_words.groupBy(
            "video_id", F.pmod(F.hash("word"), _HASH_BUCKETS).alias("bucket")
        )
        .agg(F.sum("weight").alias("weight"))
        .groupBy("video_id")
        .agg(sparse_vector.alias("features"))
        # No SQL expression builds a sparse vector, so convert the struct to VectorUDT via Arrow.
        .mapInArrow(lambda batches: batches, _VECTOR_SCHEMA)
    )
    estimator = KMeans(
        k=topics,
        distanceMeasure="cosine",
        solver="row",
        maxIter=_MAX_ITERATIONS,
        seed=seed,
    )
    model = estimator.setPredictionCol("cluster").fit(vectors)
    return materialize(model.transform(vectors).select("video_id", "cluster"))


def _compute_word_usage_rates(
    weighted_words: DataFrame, clusters: DataFrame
) -> tuple[DataFrame, int]:
    """Return the fraction of each topic's videos containing each word, and the number of topics."""
    cluster_sizes = sorted(clusters.groupBy("cluster").count().collect())
    rates = [
        F.count_if(F.col("cluster") == cluster) / size
        for cluster, size in cluster_sizes
    ]
    word_rates = (
        lookup(weighted_words, clusters, ["video_id"], "inner")
        .groupBy("word", "weight")
        .agg(F.array(*rates).alias("rates"), sum(rates).alias("total_rate"))
    )
    return materialize(word_rates), len(cluster_sizes)


def _build_topic_labels(word_rates: DataFrame, topics: int) -> list[str]:
    """Label each topic with words that are frequent in its videos and rare in others."""
    topic_word_rates = word_rates.select(
        "*", F.posexplode("rates").alias("topic", "rate")
    ).filter("rate > 0")
    relevance = F.col("weight") * F.col("rate") ** 2 / F.col("total_rate")
    top_words = top_n_per_group(
        topic_word_rates,
        ["topic"],
        [relevance.desc(), "word"],
        _WORDS_PER_TOPIC,
        "place",
    )
    ranked_rows = sorted(top_words.select("place", "topic", "word").collect())
    return [
        " ".join(row.word for row in ranked_rows if row.topic == topic)
        for topic in range(topics)
    ]


def _compute_topic_shares(
    weighted_words: DataFrame, word_rates: DataFrame, topics: int
) -> DataFrame:
    weight = F.col("weight")
    shares = [
        F.sum(weight * F.col("rates")[topic] / F.col("total_rate")) / F.sum(weight)
        for topic in range(topics)
    ]
    return (
        lookup(weighted_words.select("video_id", "word"), word_rates, ["word"], "inner")
        .groupBy("video_id")
        .agg(F.array(*shares).alias("shares"))
    )
