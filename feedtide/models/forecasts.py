"""Training and batch scoring for both forecast models. Scoring does not require labels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_add

from feedtide.functions import clock
from feedtide.models import gain_forecast, post_forecast
from feedtide.models.linear import load_correction
from feedtide.operators.facts import snapshot_hour
from feedtide.runtime import materialize


def train(
    observations: DataFrame,
    cutoff_date: date,
    post_model_path: str,
    community_model_path: str,
) -> None:
    """Fit both models on observations before ``cutoff_date`` and save each to a new directory."""
    history = observations.filter(col("apicall_date") < cutoff_date)
    for forecast, path in (
        (post_forecast, post_model_path),
        (gain_forecast, community_model_path),
    ):
        forecast.train(
            materialize(forecast.examples(history), "examples"), cutoff_date, path
        )


def score(
    observations: DataFrame,
    since: date,
    post_model_path: str,
    community_model_path: str,
) -> DataFrame:
    """Return ``predicted_upvotes`` per ``model``, ``subject`` and ``target_time``.

    For posts first observed on or after ``since``, predicts the upvote count six hours after that
    observation. For communities, predicts the gain in each hour from ``since`` onwards that follows
    a snapshot, including the upcoming hour.
    """
    # Pass the date as a string so that dates before the year 1000 also convert to the JVM.
    start_date = lit(since.isoformat()).cast("date")
    posts = post_forecast.examples(observations).filter(
        col("first_seen").cast("date") >= start_date
    )
    posts = post_forecast.predict(posts, load_correction(post_model_path))
    post_target_time = timestamp_add(
        "HOUR", lit(post_forecast.OUTCOME_HOURS[0]), "first_seen"
    )
    hours = gain_forecast.examples(observations).filter(
        col("snapshotted_on") >= start_date
    )
    hours = gain_forecast.predict(hours, load_correction(community_model_path))
    hour_start = clock.hour_start(snapshot_hour())
    return (
        posts.select(lit("post"), "post_id", post_target_time, "predicted_upvotes")
        .union(
            hours.select(lit("community"), "subreddit", hour_start, "predicted_upvotes")
        )
        .toDF("model", "subject", "target_time", "predicted_upvotes")
    )
