"""Predict a video's chart presence and view count in the next run.

Both models are backtested: they train on earlier runs and predict the `test_runs` runs before the
last, whose outcomes are known. Features use only data available as of each example's date.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from chartlake.functions.nested import named_struct
from chartlake.functions.times import days_between
from chartlake.operators.calendar import collect_run_dates, run_number
from chartlake.scratch import materialize_with_metric
from chartlake.tables import INGESTION_DATE, GLOBAL_REGION_CODE

_DAYS_TO_NEXT_RUN = 7
# The loss is quadratic for log-growth residuals up to this threshold and linear beyond it.
_HUBER_THRESHOLD = 0.05
_IRLS_ITERATIONS = 3
_REGULARISATION = 0.01
_TOLERANCE = 0.01


def predict_stay(videos: DataFrame, test_runs: int = 4) -> DataFrame:
    """Predict the `probability` that a video is in any chart next run, by logistic regression."""
    examples, label_stats = _materialize_labelled_examples(
        _build_examples(videos, test_runs), F.col("stayed").cast("double")
    )
    if label_stats.vary:
        probability = 1 / (1 + F.exp(-_fit_linear_score("binomial", examples)))
    else:
        probability = F.lit(0.5 if label_stats.mean is None else label_stats.mean)
    return examples.filter("is_test").select(
        "video_id", INGESTION_DATE, "stayed", probability.alias("probability")
    )


def forecast_views(videos: DataFrame, test_runs: int = 4) -> DataFrame:
    """Forecast `predicted_views` for the next run using robust regression on log growth.

    Forecasts may be above or below the current view count, and fall back to it on double overflow
    or underflow.
    """
    valid_examples = _build_examples(videos, test_runs).dropna(
        subset=["view_count", "next_views"]
    )
    examples, label_stats = _materialize_labelled_examples(
        valid_examples, _log_growth(F.col("view_count"), F.col("next_views"))
    )
    log_growth = (
        _fit_huber_score(examples)
        if label_stats.vary
        else F.lit(label_stats.mean or 0.0)
    )
    raw_forecast = F.col("view_count") * F.exp(log_growth)
    forecast = F.when(
        (raw_forecast > 0) & (raw_forecast < math.inf), raw_forecast
    ).otherwise(F.col("view_count"))
    return examples.filter("is_test").select(
        "video_id",
        INGESTION_DATE,
        "view_count",
        "next_views",
        forecast.alias("predicted_views"),
    )


def _materialize_labelled_examples(
    examples: DataFrame, label: Column
) -> tuple[DataFrame, Row]:
    """Return the materialized examples, plus the training labels' `mean` and whether they `vary`."""
    train_label = F.when(~F.col("is_test"), F.col("label"))
    label_stats = named_struct(
        mean=F.avg(train_label), vary=F.min(train_label) < F.max(train_label)
    )
    return materialize_with_metric(examples.withColumn("label", label), label_stats)


def _fit_huber_score(examples: DataFrame) -> Column:
    """Fit with Huber loss so outliers such as count corrections or viral spikes do not dominate."""
    score = _fit_linear_score("gaussian", examples)
    for _ in range(_IRLS_ITERATIONS):
        clipped_residual = F.greatest(
            F.abs(F.col("label") - score), F.lit(_HUBER_THRESHOLD)
        )
        score = _fit_linear_score(
            "gaussian", examples, _HUBER_THRESHOLD / clipped_residual
        )
    return score


def _fit_linear_score(
    family: str, examples: DataFrame, weight: Column | float = 1.0
) -> Column:
    """Fit a GLM on the training examples and return its linear predictor as a column expression.

    With so few features, least squares needs a single pass and IRLS only a few.
    """
    features = F.col("features")
    train_df = examples.filter("NOT is_test").select(
        "label",
        F.lit(weight).alias("weight"),
        array_to_vector(features).alias("features"),
    )
    estimator = GeneralizedLinearRegression(
        family=family, regParam=_REGULARISATION, tol=_TOLERANCE
    )
    model = estimator.setWeightCol("weight").fit(train_df)
    terms = (
        features[index] * float(coef) for index, coef in enumerate(model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def _build_examples(videos: DataFrame, test_runs: int) -> DataFrame:
    """Build one row of features and next-run outcomes per video and run, excluding the last run."""
    dates = collect_run_dates(videos)
    views, run = F.col("view_count"), F.col("run")
    observations = (
        videos.dropna(subset=["video_id"])
        .groupBy("video_id", INGESTION_DATE)
        .agg(
            F.max(F.when(views > 0, views)).alias("view_count"),
            F.max("like_count").alias("likes"),
            F.count_distinct("region_code").alias("regions"),
            F.bool_or(F.col("region_code") == GLOBAL_REGION_CODE).alias("worldwide"),
            F.min("published_date_utc").alias("published"),
        )
        .withColumn("run", run_number(F.col(INGESTION_DATE), dates))
    )
    video_window = Window.partitionBy("video_id").orderBy("run")
    in_next_run = (F.lead(run).over(video_window) == run + 1).eqNullSafe(True)
    return observations.select(
        "video_id",
        INGESTION_DATE,
        run,
        views,
        in_next_run.alias("stayed"),
        F.when(in_next_run, F.lead(views).over(video_window)).alias("next_views"),
        (run >= len(dates) - test_runs).alias("is_test"),
        _build_features(video_window).alias("features"),
    ).filter(run < len(dates))


def _build_features(video_window: WindowSpec) -> Column:
    """Build an array of age, growth, reach and popularity features, imputing nulls with 0."""
    views = F.col("view_count")
    regions = F.col("regions")
    run = F.col("run")
    cumulative_runs = F.row_number().over(video_window)
    age = F.coalesce(
        days_between(F.col("published"), F.col(INGESTION_DATE)),
        cumulative_runs * _DAYS_TO_NEXT_RUN,
    )
    age = F.greatest(age, F.lit(1))
    log_age_ratio = F.log((age + _DAYS_TO_NEXT_RUN) / age)
    recent_growth = _log_growth(F.lag(views).over(video_window), views) / (
        run - F.lag(run).over(video_window)
    )
    log_like_rate = F.log(F.col("likes") / views)
    features = [
        log_age_ratio,
        log_age_ratio**2,
        F.log(age),
        recent_growth,
        recent_growth.isNull(),
        F.log(cumulative_runs),
        F.log(regions),
        F.log(regions / F.lag(regions).over(video_window)),
        F.col("worldwide"),
        F.log(views),
        views.isNull(),
        log_like_rate,
        log_like_rate.isNull(),
    ]
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )


def _log_growth(before: Column, after: Column) -> Column:
    return F.log(after / before)
