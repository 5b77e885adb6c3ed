"""Extract job: load stored listing responses and front pages into the two raw tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    map_entries,
    min_by,
    sort_array,
    struct,
    xxhash64,
)

from feedtide.jobs.ledger import claim_new_captures
from feedtide.operators import listings, pages
from feedtide.operators.listings import MAX_POSTS
from feedtide.runtime import cached
from feedtide.sources.dataset import Dataset
from feedtide.sources.merge import quarantine
from feedtide.sources.store import OBSERVATIONS, REJECTED_LISTINGS, TITLES, Store
from feedtide.sources.table import Load


class StrictLoadError(ValueError):
    """Raised in strict mode for a response, post or rule that lenient mode would skip or repair."""


@dataclass(frozen=True)
class Feeds:
    """Listing and page captures, with the configuration used to ingest them."""

    listing_captures: DataFrame
    watchlists: DataFrame
    page_captures: DataFrame
    site_lists: DataFrame

    @classmethod
    def of(cls, dataset: Dataset) -> "Feeds":
        return cls(
            dataset.listing_captures(),
            dataset.watchlists(),
            dataset.page_captures(),
            dataset.site_lists(),
        )

    def since(self, start_date: date) -> "Feeds":
        """Filter to captures fetched on or after ``start_date``, so scans can skip older data.

        Earlier captures that are not loaded yet stay pending until a run includes them.
        """
        is_recent = col("fetched_at") >= lit(start_date.isoformat()).cast(
            "timestamp_ntz"
        )
        return replace(
            self,
            listing_captures=self.listing_captures.filter(is_recent),
            page_captures=self.page_captures.filter(is_recent),
        )

    def first_sources(self) -> "Feeds":
        """Filter to the first community in code-point order and the first site in list order."""
        community = listings.watched_names(self.watchlists).agg(
            F.min("requested_subreddit")
        )
        list_order = struct("list_id", "site_pos")
        site = pages.parse_site_entries(self.site_lists).agg(min_by("site", list_order))
        is_first_community = col("requested_subreddit") == lit(community.first()[0])
        is_first_site = col("site") == lit(site.first()[0])
        return replace(
            self,
            listing_captures=self.listing_captures.filter(is_first_community),
            page_captures=self.page_captures.filter(is_first_site),
        )


def run_extract(
    store: Store, feeds: Feeds, strict: bool = False, post_limit: int = MAX_POSTS
) -> tuple[Load, Load]:
    """Ingest posts and, if that succeeds, headlines. Return the appended observations and titles.

    For a test store, only the first community and the first site are loaded.
    """
    if store.test:
        feeds = feeds.first_sources()
    posts = ingest_posts(
        store, feeds.listing_captures, feeds.watchlists, strict, post_limit
    )
    titles = ingest_headlines(store, feeds.page_captures, feeds.site_lists, strict)
    return posts, titles


def ingest_posts(
    store: Store,
    captures: DataFrame,
    watchlists: DataFrame,
    strict: bool = False,
    post_limit: int = MAX_POSTS,
) -> Load:
    """Append posts from unprocessed captures of the communities on the watchlists."""
    table = store.table(OBSERVATIONS).create()
    new_captures, batch = claim_new_captures(
        store, table, listings.filter_watched_captures(captures, watchlists)
    )
    with parsed_posts(store, new_captures, strict, post_limit) as posts:
        return table.append(posts, batch)


@contextmanager
def parsed_posts(
    store: Store, captures: DataFrame, strict: bool = False, post_limit: int = MAX_POSTS
) -> Iterator[DataFrame]:
    """Parse ``captures``, quarantine the unreadable ones and yield the posts.

    The parsed listings stay cached until the context exits.
    """
    with cached(listings.parse_listings(captures, post_limit=post_limit)) as parsed:
        posts = listings.observations(parsed)
        rejects = listings.get_unreadable_rejects(parsed)
        if strict:
            _validate_posts(posts, rejects)
        quarantine(store.table(REJECTED_LISTINGS), rejects)
        yield posts


def _validate_posts(posts: DataFrame, rejects: DataFrame) -> None:
    if reject := rejects.first():
        raise StrictLoadError(
            f"capture {reject.capture_id} is unreadable: {reject.reason}"
        )
    if post := posts.filter(col("downs").isNull() | col("created_at").isNull()).first():
        null_column = "downs" if post.downs is None else "created_at"
        raise StrictLoadError(
            f"post {post.post_rank} of capture {post.capture_id} has no {null_column}"
        )


def ingest_headlines(
    store: Store, captures: DataFrame, site_lists: DataFrame, strict: bool = False
) -> Load:
    """Append titles from unprocessed page captures of the configured sites."""
    if strict:
        validate_rules(site_lists)
    table = store.table(TITLES).create()
    rules = pages.parse_selector_rules(site_lists)
    new_captures, batch = claim_new_captures(
        store, table, pages.filter_listed_pages(captures, rules)
    )
    return table.append(pages.extract_page_titles(new_captures, rules), batch)


def validate_rules(site_lists: DataFrame) -> None:
    if malformed := pages.find_malformed_rules(site_lists).first():
        raise StrictLoadError(
            f"{malformed.site} has a malformed rule: {malformed.rule}"
        )


def recover_headlines(
    store: Store, captures: DataFrame, site_lists: DataFrame, added_rules: DataFrame
) -> Load:
    """Backfill titles from stored pages that ``added_rules`` match and the existing rules missed.

    ``added_rules`` has the ``site``, ``tag`` and ``attributes`` of rules for sites that are already
    configured. Each page is reprocessed once per set of added rules, so reruns are idempotent.
    Afterwards, add the rules to the site lists.
    """
    table = store.table(TITLES).create()
    rule_hash = xxhash64("tag", sort_array(map_entries("attributes")))
    hashes_by_site = added_rules.groupBy("site").agg(
        sort_array(collect_set(rule_hash)).alias("added")
    )
    replays = captures.join(hashes_by_site, "site")
    replays = replays.withColumn("capture_id", xxhash64("capture_id", "added")).drop(
        "added"
    )
    new_captures, batch = claim_new_captures(
        store, table, replays, purpose="replay_ledger"
    )
    rule_sets = pages.parse_selector_rules(site_lists), added_rules.withColumn(
        "rule_pos", lit(1)
    )
    return table.append(pages.extract_recovered_titles(new_captures, *rule_sets), batch)
