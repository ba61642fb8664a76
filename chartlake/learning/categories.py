"""Predict a video's category from its title."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.numbers import whole_number
from chartlake.functions.text import words
from chartlake.operators.calendar import collect_run_dates
from chartlake.operators.joins import lookup
from chartlake.scratch import materialize, materialize_with_metric
from chartlake.tables import INGESTION_DATE

_SMOOTHING = 0.2
# Appended to every title so that all categories are scored and include their class prior.
_PRIOR_TOKEN = "<title>"


def classify_titles(videos: DataFrame, test_runs: int = 5) -> DataFrame:
    """Return `predicted_category` for videos unlabelled or first seen in the last `test_runs` runs.

    A naive Bayes model is trained on the title tokens of all other videos. The model is a
    distributed table of counts, so the vocabulary size is not capped.
    """
    valid_videos = videos.dropna(subset=["video_id", "video_title"])
    category = F.min(whole_number(F.col("category_id"), "int"))
    is_training = category.isNotNull() & ~F.min(INGESTION_DATE).isin(
        collect_run_dates(valid_videos)[-test_runs:]
    )
    tokens = F.array_append(F.array_distinct(words(F.min("video_title"))), _PRIOR_TOKEN)
    examples = materialize(
        valid_videos.groupBy("video_id").agg(
            category.alias("category_id"),
            tokens.alias("words"),
            is_training.alias("trains"),
        )
    )
    video_tokens = examples.select(
        "video_id", "category_id", "trains", F.explode("words").alias("word")
    )
    token_counts = (
        video_tokens.filter("trains")
        .groupBy("word", F.col("category_id").alias("guess"))
        .count()
    )
    return _predict_category(
        video_tokens.filter("NOT trains"), materialize(token_counts)
    )


def _predict_category(video_tokens: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return each video's highest-scoring category, breaking ties by the lowest category id.

    Each in-vocabulary word contributes the category's unseen-word log probability as a baseline.
    Only word-category pairs seen in training need a row, holding the log ratio to that baseline.
    """
    is_word = F.col("word") != _PRIOR_TOKEN
    count = F.col("count")
    log_weight = _to_decimal(
        F.when(is_word, F.log1p(count / _SMOOTHING)).otherwise(F.log(count))
    )
    category_weights = F.collect_list(
        F.struct("guess", log_weight.alias("gain"))
    ).alias("evidence")
    vocabulary, vocab_size = materialize_with_metric(
        token_counts.groupBy("word").agg(category_weights), F.count("*")
    )
    smoothed_total = (
        F.sum(F.when(is_word, count).otherwise(0)) + _SMOOTHING * vocab_size
    )
    category_baselines = token_counts.groupBy("guess").agg(
        F.log(_SMOOTHING / smoothed_total).alias("unseen")
    )
    weight_sums = (
        lookup(video_tokens, vocabulary, ["word"])
        .groupBy("video_id", "category_id")
        .agg(
            F.count(F.when(is_word, F.col("evidence"))).alias("known"),
            F.flatten(F.collect_list("evidence")).alias("evidence"),
        )
        .select("video_id", "category_id", "known", F.inline_outer("evidence"))
        .groupBy("video_id", "category_id", "known", "guess")
        .agg(F.sum("gain").alias("gain"))
    )
    log_likelihood = F.col("known") * F.col("unseen") + F.col("gain")
    return (
        lookup(weight_sums, materialize(category_baselines), ["guess"])
        .groupBy("video_id", "category_id")
        .agg(
            F.min(F.struct(-log_likelihood, "guess"))["guess"].alias(
                "predicted_category"
            )
        )
    )


def _to_decimal(value: Column) -> Column:
    """Cast to decimal so sums are order-independent and identical titles get equal predictions."""
    return value.cast("decimal(12,9)")
