"""Segment videos by views, likes, duration, region count and number of runs in the charts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.scratch import materialize_with_metric
from chartlake.tables import INGESTION_DATE

_MEASURES = ("views", "likes", "seconds", "regions", "runs")
_MIN_STDDEV = 1e-12


def segment_videos(
    videos: DataFrame, num_segments: int = 6, seed: int = 7
) -> DataFrame:
    """Return each video's k-means `segment` and its `distance` from the segment centroid.

    The measures span orders of magnitude, so they are log-transformed and standardised. Videos
    with a non-positive measure are dropped because its log is undefined. Zero-variance measures
    are excluded from the features.
    """
    moments = F.array(*(F.struct(F.avg(m), F.stddev_pop(m)) for m in _MEASURES))
    log_measures, moments = materialize_with_metric(
        _compute_log_measures(videos), moments
    )
    z_scores = {
        name: (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_MEASURES, moments)
        if stddev and stddev > _MIN_STDDEV
    }
    if not z_scores:
        return log_measures.selectExpr("video_id", "0 AS segment", "0D AS distance")
    features = array_to_vector(F.array(*z_scores))
    features_df = log_measures.withColumns(z_scores).withColumn("features", features)
    # The block solver fails if there are fewer distinct points than segments.
    estimator = KMeans(
        k=num_segments,
        predictionCol="segment",
        solver="row",
        seed=seed,
        maxIter=30,
        tol=0.01,
    )
    assignments = estimator.fit(features_df).transform(features_df)
    centroids = assignments.groupBy("segment").agg(
        *(F.avg(m).alias(f"mean_{m}") for m in z_scores)
    )
    distance = F.sqrt(sum((F.col(m) - F.col(f"mean_{m}")) ** 2 for m in z_scores))
    # The centroids are safe to broadcast: there is only one row per segment.
    return assignments.join(F.broadcast(centroids), "segment").select(
        "video_id", "segment", distance.alias("distance")
    )


def _compute_log_measures(videos: DataFrame) -> DataFrame:
    measures = (
        F.max("view_count"),
        F.max("like_count"),
        F.max("content_duration_seconds"),
        F.size(F.collect_set("region_code")),
        F.size(F.collect_set(INGESTION_DATE)),
    )
    log_measures = (
        F.log(measure).alias(name) for name, measure in zip(_MEASURES, measures)
    )
    return videos.groupBy("video_id").agg(*log_measures).dropna()
