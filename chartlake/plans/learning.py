"""ML models trained on the data directory, evaluated on holdout data instead of reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.learning import categories, next_run, recommendations, segments, topics
from chartlake.sources.datasets import read_table


def predict_chart_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a video still charts in the next run, alongside the outcome.

    The last five runs are held out from training. Returns one row per video for each of the first
    four holdout runs, so `probability` can be evaluated against the `stayed` label on unseen data.
    """
    return next_run.predict_stay(read_table(spark, data_dir, "lake_videos"))


def forecast_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each charting video's view count for the next run, alongside the actual value.

    The last five runs are held out from training. Returns one row per video for each of the first
    four holdout runs, provided its view count is known in both that run and the next.
    """
    return next_run.forecast_views(read_table(spark, data_dir, "lake_videos"))


def classify_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of each new or uncategorized video from its title.

    Videos first seen in the last five runs are held out from training, so their `category_id` can
    be used to measure the accuracy of `predicted_category`.
    """
    return categories.classify_titles(read_table(spark, data_dir, "lake_videos"))


def cluster_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster videos into six segments by views, likes, duration, reach and time in the charts.

    Segment numbers are arbitrary labels. A large `distance` from the segment's centroid indicates
    an outlier.
    """
    return segments.segment_videos(read_table(spark, data_dir, "lake_videos"))


def recommend_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new channels to each author who has commented on at least two channels.

    Recommendations are ranked best first. The last four runs are held out from training and can be
    used to measure how many recommended channels the author later commented on.
    """
    return recommendations.recommend(
        read_table(spark, data_dir, "lake_comments"), held_out_runs=4
    )


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic distribution of each video's comments, with the top terms for each topic.

    There is one row per video and topic, and each video's shares sum to 1. The model uses no labels
    or predefined word lists, so it supports any language with space-delimited words.
    """
    return topics.extract_video_topics(read_table(spark, data_dir, "lake_comments"))
