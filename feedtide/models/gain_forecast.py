"""Forecast a community's upvote gain in the next hour from its latest snapshot.

The previous hour's gain is a reasonable baseline, but it misses two effects: growth on recent posts
is about to slow, and posts that just entered the listing are about to count towards the gain.
"""

from datetime import date

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, when

from feedtide.functions import clock
from feedtide.models.linear import predict_correction, fit_correction
from feedtide.operators.facts import to_fact_candidates, snapshot_columns, winners
from feedtide.operators.gains import compute_post_deltas

_SIGNAL_COLUMNS = ("gain", "young_gain", "entry_pace", "young_entry_pace")


def examples(observations: DataFrame) -> DataFrame:
    """Build one example per non-null community and hour that follows one of its snapshots.

    The features describe that snapshot. The ``upvotes`` label is the actual gain, or null if
    unknown, as for the hour after the latest snapshot.
    """
    snapshot_second = clock.epoch_second("snapshotted_on", "snapshotted_at")
    age_hours = greatest(
        (snapshot_second - col("created_utc")) / clock.HOUR_SECONDS, lit(0.0)
    )
    # The weight starts at 1 and decays with age; posts of unknown age are treated as old.
    recency_weight = when(
        col("created_utc").isNotNull(), 1 / (1 + age_hours)
    ).otherwise(0.0)
    facts = winners(to_fact_candidates(observations)).filter(
        col("subreddit").isNotNull()
    )
    deltas = compute_post_deltas(facts.withColumn("youth", recency_weight))

    gain = when(col("gap_hours") == 1, col("upvotes"))
    entry_rate = when(gain.isNull(), col("upvote_count") * col("youth"))
    signals = (gain, gain * col("youth"), entry_rate, entry_rate * col("youth"))
    snapshots = deltas.groupBy("subreddit", "hour").agg(
        *[
            F.sum(signal).alias(name)
            for name, signal in zip(_SIGNAL_COLUMNS, signals, strict=True)
        ]
    )
    community_window = Window.partitionBy("subreddit").orderBy("hour")
    return snapshots.select(
        "subreddit",
        *snapshot_columns(col("hour") + 1),
        F.max("gain").over(community_window.rangeBetween(1, 1)).alias("upvotes"),
        *_SIGNAL_COLUMNS,
        avg("gain")
        .over(community_window.rangeBetween(1 - clock.DAY_HOURS, 0))
        .alias("usual_gain"),
    ).fillna(0, [*_SIGNAL_COLUMNS, "usual_gain"])


def train(
    hours: DataFrame, cutoff_date: date, model_path: str
) -> LinearRegressionModel:
    """Fit and save a model on the labelled `examples` before ``cutoff_date``.

    The spread of gains is proportional to their magnitude, so examples are weighted by inverse
    magnitude to stop a few viral hours from dominating the fit.
    """
    labelled = hours.filter(
        col("upvotes").isNotNull() & (col("snapshotted_on") < cutoff_date)
    )
    weight = 1 / (1 + F.abs("gain") + F.abs("entry_pace"))
    return fit_correction(
        labelled, _feature_columns(), col("upvotes") - col("gain"), weight, model_path
    )


def predict(hours: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add ``predicted_upvotes`` using only features from earlier snapshots."""
    return hours.withColumn(
        "predicted_upvotes", col("gain") + predict_correction(model, _feature_columns())
    )


def _feature_columns() -> list[Column]:
    return [col(name).cast("double") for name in (*_SIGNAL_COLUMNS, "usual_gain")]
