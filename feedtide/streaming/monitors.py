"""Streaming monitors for collector failure rates and polling gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions import clock
from feedtide.schemas import DATE, HTTP_OK, LONG, TEXT, TIMESTAMP, build_schema
from feedtide.sources.merge import merge_into_partitions
from feedtide.sources.store import Store
from feedtide.sources.table import Batch, TableSpec
from feedtide.streaming.landing import (
    LISTING_FEED,
    OBSERVATION_FEED,
    PAGE_FEED,
    Landing,
)

PERIOD_HOURS = 6
SESSION_GAP_SECONDS = 90 * 60

CAPTURE_HEALTH = TableSpec(
    "capture_health",
    build_schema(
        feed=TEXT,
        source=TEXT,
        period_start=TIMESTAMP,
        captures=LONG,
        failures=LONG,
        last_success=TIMESTAMP,
        period_day=DATE,
    ),
    day="period_day",
)
POLLING_SESSIONS = TableSpec(
    "polling_sessions",
    build_schema(
        subreddit=TEXT,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        observations=LONG,
        ended_on=DATE,
    ),
    day="ended_on",
)


def start_capture_health(landing: Landing, store: Store) -> StreamingQuery:
    """Count captures and failures per source over six-hour windows that slide hourly."""
    listings = _to_capture_outcomes(
        landing.stream(LISTING_FEED), "listings", "requested_subreddit", "body"
    )
    pages = _to_capture_outcomes(landing.stream(PAGE_FEED), "pages", "site", "html")

    def merge_batch(outcomes: DataFrame, batch: Batch) -> None:
        merge_into_partitions(
            store.table(CAPTURE_HEALTH),
            _explode_sliding_periods(outcomes),
            _aggregate_periods,
            batch,
        )

    return landing.start(
        listings.unionByName(pages), store, CAPTURE_HEALTH, merge_batch
    )


def capture_health(store: Store) -> DataFrame:
    return store.table(CAPTURE_HEALTH).read().drop(CAPTURE_HEALTH.day)


def _to_capture_outcomes(
    captures: DataFrame, feed_name: str, source_col: str, content_col: str
) -> DataFrame:
    """Return each capture's epoch ``hour`` and ``success`` timestamp (null if it failed)."""
    fetched_at = col("fetched_at")
    succeeded = (col("http_status") == HTTP_OK) & (octet_length(content_col) > 0)
    return captures.select(
        lit(feed_name).alias("feed"),
        col(source_col).alias("source"),
        clock.epoch_hour(fetched_at.cast("date"), F.hour(fetched_at)).alias("hour"),
        when(succeeded, fetched_at).alias("success"),
    )


def _explode_sliding_periods(outcomes: DataFrame) -> DataFrame:
    """Aggregate by source and hour, then emit one row per sliding window containing that hour."""
    hourly = outcomes.groupBy("feed", "source", "hour").agg(
        count("*").alias("captures"),
        count_if(col("success").isNull()).alias("failures"),
        F.max("success").alias("last_success"),
    )
    hour = col("hour")
    periods = hourly.withColumn(
        "hour", explode(sequence(hour - PERIOD_HOURS + 1, hour))
    )
    period_cols = {
        "period_start": clock.hour_start(hour),
        "period_day": clock.epoch_hour_to_date(hour),
    }
    return periods.withColumns(period_cols).drop("hour")


def _aggregate_periods(totals: DataFrame) -> DataFrame:
    return totals.groupBy("feed", "source", "period_start", "period_day").agg(
        F.sum("captures").alias("captures"),
        F.sum("failures").alias("failures"),
        F.max("last_success").alias("last_success"),
    )


def start_polling_sessions(landing: Landing, store: Store) -> StreamingQuery:
    """Sessionize observations per subreddit, starting a new session after a gap over 90 minutes."""

    def update_sessions(observations: DataFrame, batch: Batch) -> None:
        table = store.table(POLLING_SESSIONS)
        if min_date := observations.agg(F.min("apicall_date")).first()[0]:
            # New rows cannot extend a session that ended earlier than the day before min_date.
            days = table.days(after=min_date - timedelta(days=2))
            intervals = (
                table.read(days)
                .drop("ended_on")
                .unionByName(_build_hourly_intervals(observations))
            )
            table.replace(days, _merge_intervals(intervals), batch)

    valid_df = landing.stream(OBSERVATION_FEED).filter(col("subreddit").isNotNull())
    events_df = valid_df.select(
        "subreddit", "apicall_date", OBSERVATION_FEED.second().alias("second")
    )
    return landing.start(events_df, store, POLLING_SESSIONS, update_sessions)


def polling_sessions(store: Store) -> DataFrame:
    return store.table(POLLING_SESSIONS).read().drop(POLLING_SESSIONS.day)


def _build_hourly_intervals(observations: DataFrame) -> DataFrame:
    """Build one interval per subreddit and hour, as gaps within an hour cannot end a session."""
    hourly = observations.groupBy(
        "subreddit", floor(col("second") / clock.HOUR_SECONDS).alias("hour")
    )
    return hourly.agg(
        clock.from_epoch_seconds(F.min("second")).alias("started_at"),
        clock.from_epoch_seconds(F.max("second")).alias("ended_at"),
        count("*").alias("observations"),
    ).drop("hour")


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each subreddit's intervals that overlap or are at most the session gap apart."""
    window = Window.partitionBy("subreddit").orderBy("started_at", "ended_at")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = clock.to_epoch_seconds(col("started_at")) - clock.to_epoch_seconds(
        previous_max_end
    )
    return (
        intervals.withColumn("begins", gap > SESSION_GAP_SECONDS)
        .withColumn("session", count_if("begins").over(window))
        .groupBy("subreddit", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("observations").alias("observations"),
        )
        .withColumn("ended_on", col("ended_at").cast("date"))
    )
