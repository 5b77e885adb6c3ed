"""Streaming ingestion of listings and pages, using the same operators as the batch extract."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedtide.jobs.extract import parsed_posts
from feedtide.operators.listings import filter_watched_captures
from feedtide.operators.pages import extract_page_titles, parse_selector_rules
from feedtide.schemas import INT, LONG, build_schema
from feedtide.sources.store import OBSERVATIONS, TITLES, Store
from feedtide.sources.table import Batch, TableSpec
from feedtide.streaming.landing import LISTING_FEED, PAGE_FEED, Landing

# Variants of the raw tables with lineage columns that identify each row's source capture.
TRACED_OBSERVATIONS = TableSpec(
    "traced_observations",
    build_schema(OBSERVATIONS.schema, capture_id=LONG),
    OBSERVATIONS.day,
)
TRACED_TITLES = TableSpec(
    "traced_titles",
    build_schema(TITLES.schema, capture_id=LONG, title_pos=INT),
    TITLES.day,
)


def start_post_ingest(
    landing: Landing,
    store: Store,
    watchlists: DataFrame,
    target: TableSpec = OBSERVATIONS,
) -> StreamingQuery:
    """Append the posts from incoming watchlisted listings, and quarantine malformed ones."""

    def process_batch(captures: DataFrame, batch: Batch) -> None:
        with parsed_posts(
            store, filter_watched_captures(captures, watchlists)
        ) as posts:
            store.table(target).append(posts, batch)

    return landing.start(landing.stream(LISTING_FEED), store, target, process_batch)


def start_headline_ingest(
    landing: Landing, store: Store, site_lists: DataFrame, target: TableSpec = TITLES
) -> StreamingQuery:
    """Append the distinct titles from each incoming page of a site in ``site_lists``."""
    rules = parse_selector_rules(site_lists)

    def process_batch(captures: DataFrame, batch: Batch) -> None:
        store.table(target).append(extract_page_titles(captures, rules), batch)

    return landing.start(landing.stream(PAGE_FEED), store, target, process_batch)
