"""Forecast a post's upvotes six hours ahead from its first observation.

Growth is multiplicative and slows with age, so the model works in log space: ten upvotes after a
minute indicate far more growth than ten after a day.
"""

import math
from datetime import date

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, least, lit, log1p, min_by, when

from feedtide.functions import clock
from feedtide.models.linear import predict_correction, fit_correction
from feedtide.operators.facts import observed_second
from feedtide.operators.readings import aggregate_post_readings

# The label comes from the earliest observation within this range of hours after the first.
OUTCOME_HOURS = (6, 12)

_MAX_LOG_COUNT = math.log(2**31)


def examples(observations: DataFrame) -> DataFrame:
    """Build one example per post from its first observation.

    The ``later_upvotes`` label and its ``later_seen`` timestamp are null until observed.
    """
    second = col("second")
    value_columns = ("ups", "num_comments", "created_utc", "post_rank")
    readings = aggregate_post_readings(
        observations.dropna(subset=["name", "ups"]),
        ["name"],
        per_second=[F.max(name).alias(name) for name in value_columns],
        per_post=[F.min(observed_second()).alias("start")],
    )
    in_label_window = ((second - col("start")) / clock.HOUR_SECONDS).between(
        *OUTCOME_HOURS
    )
    return readings.groupBy(col("name").alias("post_id")).agg(
        clock.from_epoch_seconds(F.min(second)).alias("first_seen"),
        min_by("ups", second).alias("first_upvotes"),
        min_by("num_comments", second).alias("first_comments"),
        min_by("post_rank", second).alias("first_rank"),
        min_by(second - col("created_utc"), second).alias("age_seconds"),
        clock.from_epoch_seconds(F.min(when(in_label_window, second))).alias(
            "later_seen"
        ),
        min_by("ups", when(in_label_window, second)).alias("later_upvotes"),
    )


def train(
    posts: DataFrame, cutoff_date: date, model_path: str
) -> LinearRegressionModel:
    """Fit and save a model on the `examples` whose label was observed before ``cutoff_date``."""
    labelled = posts.filter(col("later_seen").cast("date") < cutoff_date)
    log_growth = _log_count("later_upvotes") - _log_count("first_upvotes")
    return fit_correction(
        labelled, _feature_columns(), log_growth, lit(1.0), model_path
    )


def predict(posts: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add ``predicted_upvotes`` using only features from the first observation."""
    log_count = _log_count("first_upvotes") + predict_correction(
        model, _feature_columns()
    )
    clipped_log_count = least(greatest(log_count, lit(0.0)), lit(_MAX_LOG_COUNT))
    return posts.withColumn("predicted_upvotes", expm1(clipped_log_count))


def _feature_columns() -> list[Column]:
    upvotes = _log_count("first_upvotes")
    age = log1p(greatest(col("age_seconds") / 60, lit(0.0)))
    age_missing = col("age_seconds").isNull().cast("double")
    polynomial_terms = [
        upvotes,
        age,
        upvotes * upvotes,
        upvotes * age,
        age * age,
        age * age * age,
    ]
    return [
        *polynomial_terms,
        age_missing,
        _log_count("first_comments"),
        _log_count("first_rank"),
    ]


def _log_count(name: str) -> Column:
    """Return ``log1p`` of a count column, treating null and negative counts as 0."""
    return log1p(greatest(col(name), lit(0)))
