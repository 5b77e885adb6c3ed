"""Plans that replay a dataset through a streaming query, with restarts, and return its output."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtide.plans.workspace import TODAY, create_scratch_store
from feedtide.reports.quality import stage_counts
from feedtide.runtime import scratch_path
from feedtide.schemas import OBSERVATION_SCHEMA, TITLE_SCHEMA
from feedtide.sources.dataset import Dataset
from feedtide.sources.store import FACTS, METRICS, OBSERVATIONS, Store
from feedtide.streaming import headlines, hourly, ingest, milestones, monitors
from feedtide.streaming.landing import (
    LISTING_FEED,
    OBSERVATION_FEED,
    PAGE_FEED,
    TITLE_FEED,
    Feed,
    Landing,
)
from feedtide.streaming.replay import replay

_ARCHIVE_READERS = {
    LISTING_FEED: Dataset.listing_captures,
    PAGE_FEED: Dataset.page_captures,
    OBSERVATION_FEED: Dataset.observations,
    TITLE_FEED: Dataset.titles,
}


def _replay_into_store(
    data: Dataset, start: Callable[[Landing, Store], StreamingQuery], *feeds: Feed
) -> Store:
    store = create_scratch_store(data)
    landing_zone = Landing(data.spark, scratch_path(data.spark, "landing"))
    replay(
        landing_zone,
        {feed: _ARCHIVE_READERS[feed](data) for feed in feeds},
        partial(start, landing_zone, store),
    )
    return store


def stream_post_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a stream of listing responses and return the raw posts with their capture IDs."""
    data = Dataset(spark, folder)
    target = ingest.TRACED_OBSERVATIONS
    start = partial(
        ingest.start_post_ingest, watchlists=data.watchlists(), target=target
    )
    posts = _replay_into_store(data, start, LISTING_FEED).table(target).read()
    return posts.select("capture_id", *OBSERVATION_SCHEMA.names)


def stream_headline_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream front pages and return each page's distinct titles with position and capture ID."""
    data = Dataset(spark, folder)
    target = ingest.TRACED_TITLES
    start = partial(
        ingest.start_headline_ingest, site_lists=data.site_lists(), target=target
    )
    titles = _replay_into_store(data, start, PAGE_FEED).table(target).read()
    return titles.select("capture_id", "title_pos", *TITLE_SCHEMA.names)


def stream_hourly_refresh(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Stream observations and return the metrics for every closed hour."""
    start = partial(hourly.start_hourly_refresh, today=today)
    return (
        _replay_into_store(Dataset(spark, folder), start, OBSERVATION_FEED)
        .table(METRICS)
        .read()
    )


def stream_captures_to_metrics(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Stream the post feed end to end and report raw rows, facts and metrics per community-hour."""
    data = Dataset(spark, folder)
    start = partial(hourly.start_post_feed, watchlists=data.watchlists(), today=today)
    store = _replay_into_store(data, start, LISTING_FEED)
    return stage_counts(
        *[store.table(spec).read() for spec in (OBSERVATIONS, FACTS, METRICS)]
    )


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert observations as they arrive and return each post's latest state per hour."""
    store = _replay_into_store(
        Dataset(spark, folder), hourly.start_fact_upsert, OBSERVATION_FEED
    )
    return hourly.read_live_facts(store)


def stream_new_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each new headline once and return the table of first occurrences."""
    store = _replay_into_store(
        Dataset(spark, folder), headlines.start_new_headlines, TITLE_FEED
    )
    return headlines.read_first_sightings(store)


def stream_capture_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count captures and failures for each community and site over six-hour sliding windows."""
    start = monitors.start_capture_health
    store = _replay_into_store(Dataset(spark, folder), start, LISTING_FEED, PAGE_FEED)
    return monitors.capture_health(store)


def stream_polling_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each community's polling sessions. Gaps between sessions are outages."""
    store = _replay_into_store(
        Dataset(spark, folder), monitors.start_polling_sessions, OBSERVATION_FEED
    )
    return monitors.polling_sessions(store)


def stream_post_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the times at which each post first reached 100, 1,000 and 10,000 upvotes."""
    store = _replay_into_store(
        Dataset(spark, folder), milestones.start_post_milestones, OBSERVATION_FEED
    )
    return milestones.read_reached_milestones(store)


def stream_headline_post_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find posts seen in a listing while a matching headline was on a front page."""
    start = headlines.start_headline_post_matches
    store = _replay_into_store(Dataset(spark, folder), start, LISTING_FEED, TITLE_FEED)
    return headlines.read_headline_post_matches(store)
