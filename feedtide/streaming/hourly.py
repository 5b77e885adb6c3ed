"""Streaming jobs for hourly facts: load each hour when it closes, or upsert as rows arrive."""

from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedtide.jobs.extract import parsed_posts
from feedtide.jobs.refresh import CLOSED_HOURS, refresh
from feedtide.jobs.transform import Schedule
from feedtide.operators.facts import (
    CANDIDATE_SCHEMA,
    to_fact_candidates,
    get_unidentified_observations,
    winners,
)
from feedtide.operators.listings import filter_watched_captures
from feedtide.sources.store import FACTS, METRICS, UNIDENTIFIED_OBSERVATIONS, Store
from feedtide.sources.table import Batch
from feedtide.streaming.landing import LISTING_FEED, OBSERVATION_FEED, Landing

# Each micro-batch's deduplicated facts, with the columns needed to rank them against later rows.
LIVE_FACTS = replace(
    FACTS, name="live_post_snapshots", schema=CANDIDATE_SCHEMA, fold=winners
)


def start_hourly_refresh(
    landing: Landing, store: Store, today: date | None = None
) -> StreamingQuery:
    """Store incoming observations, and load the facts and metrics for each hour as it closes.

    See `feedtide.jobs.refresh`. ``today`` defaults to the UTC date at each micro-batch.
    """

    def process_batch(observations: DataFrame, batch: Batch) -> None:
        refresh(store, observations, batch, _build_schedule(today))

    return landing.start(
        landing.stream(OBSERVATION_FEED), store, METRICS, process_batch
    )


def start_post_feed(
    landing: Landing, store: Store, watchlists: DataFrame, today: date | None = None
) -> StreamingQuery:
    """Parse incoming watchlisted listings and process their posts as in `start_hourly_refresh`."""

    def process_batch(captures: DataFrame, batch: Batch) -> None:
        with parsed_posts(
            store, filter_watched_captures(captures, watchlists)
        ) as posts:
            refresh(store, posts, batch, _build_schedule(today))

    return landing.start(
        landing.stream(LISTING_FEED), store, CLOSED_HOURS, process_batch
    )


def _build_schedule(today: date | None) -> Schedule:
    return Schedule(today or datetime.now(UTC).date())


def start_fact_upsert(landing: Landing, store: Store) -> StreamingQuery:
    """Maintain each post's latest state per hour, including open hours and arbitrarily late rows.

    Writes are append-only, so cost scales with batch size. Read the result with `read_live_facts`.
    """

    def process_batch(observations: DataFrame, batch: Batch) -> None:
        store.table(UNIDENTIFIED_OBSERVATIONS).append(
            get_unidentified_observations(observations), batch
        )
        store.table(LIVE_FACTS).append(winners(to_fact_candidates(observations)), batch)

    return landing.start(
        landing.stream(OBSERVATION_FEED), store, LIVE_FACTS, process_batch
    )


def read_live_facts(store: Store) -> DataFrame:
    """Return the deduplicated facts written by `start_fact_upsert`, in the fact table's schema."""
    return store.table(LIVE_FACTS).folded().select(*FACTS.schema.names)
