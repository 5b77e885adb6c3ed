"""Streaming jobs that detect new headlines and match headlines to posts with the same title."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count_distinct,
    exists,
    explode,
    floor,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions import clock
from feedtide.operators.listings import parse_listings, explode_ranked_posts
from feedtide.operators.relational import collect_distinct_days, salted_join
from feedtide.operators.titles import scraped_second, with_wording
from feedtide.runtime import cached, materialize
from feedtide.schemas import DATE, LONG, TEXT, TIMESTAMP, build_schema
from feedtide.sources.store import Store
from feedtide.sources.table import Batch, TableSpec
from feedtide.streaming.landing import (
    LISTING_FEED,
    TITLE_FEED,
    Landing,
    micro_batch_marker,
)

MATCH_WINDOW_SECONDS = 2 * clock.HOUR_SECONDS

# Within a bucket of this size, the match windows of all scrapes overlap, so only the first and
# last scrape times are needed. The size divides evenly into a day.
_TIME_BUCKET_SECONDS = 2 * MATCH_WINDOW_SECONDS

_MATCH_KEY = ["post_id", "wording", "site"]


def _get_latest_matches(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each daily match. Matches only grow, so min/max suffices."""
    return revisions.groupBy(*_MATCH_KEY, "fetched_on").agg(
        F.min("first_matched_at").alias("first_matched_at"),
        F.max("captures").alias("captures"),
    )


_FIRST_SIGHTING_SCHEMA = build_schema(
    site=TEXT, title=TEXT, first_seen=TIMESTAMP, first_seen_on=DATE
)
ANNOUNCEMENTS = TableSpec(
    "headline_announcements", _FIRST_SIGHTING_SCHEMA, day="first_seen_on"
)
CORRECTIONS = TableSpec(
    "headline_corrections", _FIRST_SIGHTING_SCHEMA, day="first_seen_on"
)

POST_WORDINGS = TableSpec(
    "post_wordings",
    build_schema(
        post_id=TEXT, wording=TEXT, fetched_at=TIMESTAMP, captures=LONG, fetched_on=DATE
    ),
    day="fetched_on",
)
HEADLINE_WORDINGS = TableSpec(
    "headline_wordings",
    build_schema(
        wording=TEXT, site=TEXT, first_second=LONG, last_second=LONG, scrape_date=DATE
    ),
    day="scrape_date",
)
DAILY_MATCHES = TableSpec(
    "headline_post_matches",
    build_schema(
        post_id=TEXT,
        wording=TEXT,
        site=TEXT,
        first_matched_at=TIMESTAMP,
        captures=LONG,
        fetched_on=DATE,
    ),
    day="fetched_on",
    fold=_get_latest_matches,
)


def start_new_headlines(landing: Landing, store: Store) -> StreamingQuery:
    """Emit each title once per site and track when it was first seen.

    A late row with an earlier timestamp produces a correction, not a second announcement. Titles
    are tracked in the state store, so micro-batches do not read any table.
    """

    def write_batch(changes: DataFrame, batch: Batch) -> None:
        store.table(ANNOUNCEMENTS).append(changes.filter("is_new"), batch)
        store.table(CORRECTIONS).append(changes.filter(~col("is_new")), batch)

    titles = landing.stream(TITLE_FEED).filter(col("title") != "")
    titles = titles.withColumns(
        {"second": scraped_second(), "arrival": micro_batch_marker()}
    )
    title_state = titles.groupBy("site", "title").agg(
        F.min(struct("second", "arrival")).alias("first"),
        (F.min("arrival") == F.max("arrival")).alias("is_new"),
    )
    first_seen = clock.from_epoch_seconds("first.second")
    changes = title_state.filter(
        col("first.arrival") == micro_batch_marker()
    ).withColumns({"first_seen": first_seen, "first_seen_on": first_seen.cast("date")})
    return landing.start_on_updates(changes, store, ANNOUNCEMENTS, write_batch)


def read_first_sightings(store: Store) -> DataFrame:
    """Return the earliest ``first_seen`` time for each site and title, including corrections."""
    records = store.table(ANNOUNCEMENTS).read().union(store.table(CORRECTIONS).read())
    return records.groupBy("site", "title").agg(F.min("first_seen").alias("first_seen"))


def start_headline_post_matches(landing: Landing, store: Store) -> StreamingQuery:
    """Match posts to headlines with the same normalized title scraped within two hours of them.

    Both feeds are stored pre-aggregated. Each micro-batch recomputes matches only for the titles
    and dates it affects, so results do not depend on which side arrives first or how late.
    """

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        post_table = store.table(POST_WORDINGS)
        headline_table = store.table(HEADLINE_WORDINGS)
        is_title = col("capture_id").isNull()
        with (
            cached(
                _extract_post_wordings(
                    rows.filter(~is_title).drop(*TITLE_FEED.schema.names)
                )
            ) as new_posts,
            cached(_extract_headline_wordings(rows.filter(is_title))) as new_headlines,
        ):
            post_table.append(new_posts, batch)
            headline_table.append(new_headlines, batch)
            # Materialize the keys so Spark has size statistics and can broadcast them when small.
            affected_keys = materialize(
                _find_affected_keys(new_posts, new_headlines), "wordings"
            )
        if days := set(post_table.days()).intersection(
            collect_distinct_days(affected_keys, "fetched_on")
        ):
            headline_days = {
                day + timedelta(days=offset) for day in days for offset in (-1, 0, 1)
            }
            matches = _compute_daily_matches(
                post_table.read(days).join(
                    affected_keys, ["wording", "fetched_on"], "left_semi"
                ),
                headline_table.read(headline_days).join(
                    affected_keys, "wording", "left_semi"
                ),
            )
            store.table(DAILY_MATCHES).append(matches, batch)

    listings = landing.stream(LISTING_FEED)
    titles = landing.stream(TITLE_FEED)
    combined_stream = listings.unionByName(titles, allowMissingColumns=True)
    return landing.start(combined_stream, store, DAILY_MATCHES, process_batch)


def read_headline_post_matches(store: Store) -> DataFrame:
    """Return the first match time and capture count per post, normalized title and site."""
    daily_matches = store.table(DAILY_MATCHES).folded()
    return daily_matches.groupBy(*_MATCH_KEY).agg(
        F.min("first_matched_at").alias("first_matched_at"),
        F.sum("captures").alias("captures"),
    )


def _find_affected_keys(posts: DataFrame, headlines: DataFrame) -> DataFrame:
    """Return the distinct (``wording``, ``fetched_on``) keys whose matches new rows can change."""
    bounds = (
        col("first_second") - MATCH_WINDOW_SECONDS,
        col("last_second") + MATCH_WINDOW_SECONDS,
    )
    days = explode(
        array(*[clock.from_epoch_seconds(bound).cast("date") for bound in bounds])
    )
    return (
        posts.select("wording", "fetched_on")
        .union(headlines.select("wording", days))
        .distinct()
    )


def _time_bucket(epoch_seconds: Column) -> Column:
    return floor(epoch_seconds / _TIME_BUCKET_SECONDS)


def _extract_post_wordings(captures: DataFrame) -> DataFrame:
    posts = explode_ranked_posts(parse_listings(captures, fields=["name", "title"]))
    return (
        with_wording(posts.dropna(subset=["name", "title"]))
        .groupBy(col("name").alias("post_id"), "wording", "fetched_at")
        .agg(count_distinct("capture_id").alias("captures"))
        .withColumn("fetched_on", col("fetched_at").cast("date"))
    )


def _extract_headline_wordings(titles: DataFrame) -> DataFrame:
    epoch_seconds = scraped_second()
    by_bucket = titles.groupBy(
        "site", "title", "scrape_date", _time_bucket(epoch_seconds).alias("slot")
    )
    intervals = by_bucket.agg(
        F.min(epoch_seconds).alias("first_second"),
        F.max(epoch_seconds).alias("last_second"),
    )
    return with_wording(intervals)


def _compute_daily_matches(posts: DataFrame, headlines: DataFrame) -> DataFrame:
    """Run the range join as an equi-join on title and date, then filter by each site's windows."""
    window_start = clock.from_epoch_seconds(
        F.min("first_second") - MATCH_WINDOW_SECONDS
    )
    window_end = clock.from_epoch_seconds(F.max("last_second") + MATCH_WINDOW_SECONDS)
    days = array_distinct(array("begin", "end").cast("array<date>"))
    # There is one window per time bucket, and at most eight can overlap a given day.
    match_windows = (
        headlines.groupBy("wording", "site", _time_bucket(col("first_second")))
        .agg(window_start.alias("begin"), window_end.alias("end"))
        .withColumn("fetched_on", explode(days))
        .groupBy("wording", "site", "fetched_on")
        .agg(collect_list(struct("begin", "end")).alias("spans"))
    )
    is_in_window = exists(
        "spans", lambda span: col("fetched_at").between(span["begin"], span["end"])
    )
    return (
        salted_join(
            posts, match_windows, ["wording", "fetched_on"], spread_by="post_id"
        )
        .filter(is_in_window)
        .groupBy(*_MATCH_KEY, "fetched_on", "salt")
        .agg(
            F.min("fetched_at").alias("first_matched_at"),
            F.sum("captures").alias("captures"),
        )
    )
