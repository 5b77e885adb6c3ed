"""Plans that train and apply models. Forecasts are backtested on a time-based holdout set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedtide.models import forecasts, gain_forecast, post_forecast, rhythms, topics
from feedtide.runtime import materialize, scratch_path
from feedtide.schemas import METRIC_KEY
from feedtide.sources.dataset import Dataset

HOLDOUT_START_DATE = date(2024, 3, 25)


def post_upvote_forecast(
    spark: SparkSession,
    folder: str,
    held_out_from: date = HOLDOUT_START_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Return each holdout post's actual and predicted upvotes six hours after it was first seen."""
    examples = materialize(
        post_forecast.examples(Dataset(spark, folder).observations()), "examples"
    )
    model = post_forecast.train(
        examples, held_out_from, model_path or scratch_path(spark, "model")
    )
    holdout = examples.filter(col("first_seen").cast("date") >= held_out_from)
    holdout = holdout.dropna(subset="later_upvotes")
    return post_forecast.predict(holdout, model).select(
        "post_id", "first_seen", "first_upvotes", "later_upvotes", "predicted_upvotes"
    )


def community_gain_forecast(
    spark: SparkSession,
    folder: str,
    held_out_from: date = HOLDOUT_START_DATE,
    model_path: str | None = None,
) -> DataFrame:
    """Return actual and predicted upvote gains per community and holdout hour."""
    examples = materialize(
        gain_forecast.examples(Dataset(spark, folder).observations()), "examples"
    )
    model = gain_forecast.train(
        examples, held_out_from, model_path or scratch_path(spark, "model")
    )
    holdout = examples.dropna(subset="upvotes").filter(
        col("snapshotted_on") >= held_out_from
    )
    predictions = gain_forecast.predict(holdout, model)
    return predictions.select(*METRIC_KEY, "upvotes", "predicted_upvotes")


def forecast_scoring(
    spark: SparkSession,
    folder: str,
    held_out_from: date = HOLDOUT_START_DATE,
    post_model: str | None = None,
    community_model: str | None = None,
) -> DataFrame:
    """Train and save both models, then load them to score all holdout posts and community-hours."""
    observations = Dataset(spark, folder).observations()
    model_paths = [
        path or scratch_path(spark, "model") for path in (post_model, community_model)
    ]
    forecasts.train(observations, held_out_from, *model_paths)
    return forecasts.score(observations, held_out_from, *model_paths)


def community_rhythm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster communities into four groups by their hour-of-day posting pattern."""
    return rhythms.rhythm_clusters(Dataset(spark, folder).observations())


def headline_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Train a topic model on the headlines and return each site's daily topic distribution."""
    titles = Dataset(spark, folder).titles()
    corpus = topics.documents(titles)
    return topics.daily_topic_shares(titles, corpus, topics.train(corpus))
