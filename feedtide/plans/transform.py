"""Plans for the transform stage: hourly facts and metrics, computed directly or by backfill."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from feedtide.jobs.extract import Feeds, ingest_posts, run_extract
from feedtide.jobs.transform import (
    Schedule,
    backfill_facts,
    backfill_metrics,
    run_transform,
)
from feedtide.operators import backlog, facts, gains
from feedtide.operators.backlog import LOOKBACK_DAYS, Hourly
from feedtide.plans.workspace import TODAY, union_with_labels, create_scratch_store
from feedtide.reports import communities
from feedtide.sources.dataset import Dataset
from feedtide.sources.store import FACTS, METRICS, OBSERVATIONS, TITLES


def latest_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return each post's latest state per clock hour over the full raw history."""
    return facts.latest_per_hour(Dataset(spark, folder).observations())


def snapshot_rank(spark: SparkSession, folder: str) -> DataFrame:
    """List each community's observed hours, the gaps between them and which gaps are bridged."""
    return communities.list_observed_hours(Dataset(spark, folder).facts())


def snapshot_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each post's counter deltas between consecutive snapshots of its community."""
    delta_cols = [
        col(counter).alias(f"new_{counter}") for counter in gains.COUNTER_COLUMNS
    ]
    post_gains = gains.compute_post_gains(Dataset(spark, folder).facts())
    return post_gains.select(*FACTS.key, "subreddit", "gap_hours", *delta_cols)


def hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each community's hourly gains directly from the full raw history."""
    return gains.hourly_metrics(latest_per_hour(spark, folder))


def hourly_metrics_anchored(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all hourly metrics with the backfill logic, including posts that change community."""
    return gains.anchored_metrics(Dataset(spark, folder).facts())


def missing_hours(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """List the pending hours for the fact and metric backfills in chronological order."""
    data = Dataset(spark, folder)
    observations = Hourly.observations(data.observations())
    stored_facts = Hourly.snapshots(data.facts())
    stored_metrics = Hourly.snapshots(data.metrics())
    missing_by_stage = {
        "facts": backlog.missing_hours(
            observations, stored_facts, today, lookback_days
        ),
        "metrics": backlog.missing_hours(
            stored_facts, stored_metrics, today, lookback_days
        ),
    }
    return union_with_labels("stage", missing_by_stage).orderBy(
        "day", "hour_of_day", "stage"
    )


def fact_backfill(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Backfill missing hours from the observations and return the fact table."""
    data = Dataset(spark, folder)
    store = create_scratch_store(data, FACTS)
    backfill_facts(store, data.observations(), Schedule(today, lookback_days))
    return store.table(FACTS).read()


def metrics_backfill(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    lookback_days: int = LOOKBACK_DAYS,
    bridge_days: int = gains.BRIDGE_DAYS,
) -> DataFrame:
    """Backfill missing hours from the stored facts and return the metric table."""
    data = Dataset(spark, folder)
    store = create_scratch_store(data, METRICS)
    backfill_metrics(store, data.facts(), Schedule(today, lookback_days, bridge_days))
    return store.table(METRICS).read()


def transform_run(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Run the transform, updating the facts first, and return the newly added metric rows."""
    data = Dataset(spark, folder)
    store = create_scratch_store(data, FACTS, METRICS)
    _, metrics_load = run_transform(store, Schedule(today), data.observations())
    return metrics_load.read()


def transform_restart(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    stopped_at: datetime = datetime(2024, 3, 20, 12),
) -> DataFrame:
    """Resume a transform interrupted once per stage and return hourly totals for both tables."""
    data = Dataset(spark, folder)
    store = create_scratch_store(data, FACTS, METRICS)
    observations = data.observations()
    full_schedule = Schedule(today)
    partial_schedule = Schedule(today, closed_before=stopped_at)

    backfill_facts(store, observations, partial_schedule)

    backfill_facts(store, observations, full_schedule)
    backfill_metrics(store, store.table(FACTS).read(), partial_schedule)

    run_transform(store, full_schedule, observations)

    fact_rows = store.table(FACTS).read().withColumn("is_fact", lit(True))
    combined_rows = fact_rows.unionByName(
        store.table(METRICS).read(), allowMissingColumns=True
    )
    return combined_rows.groupBy("snapshotted_on", "snapshotted_hour").agg(
        count("is_fact").alias("fact_rows"),
        count_if(col("is_fact").isNull()).alias("metric_rows"),
        F.sum("upvote_count").alias("upvote_total"),
        F.sum("upvotes").alias("upvote_gain"),
    )


def captures_to_metrics(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Bootstrap a new store from listing responses alone and return its metrics."""
    data = Dataset(spark, folder)
    store = create_scratch_store(data)
    ingest_posts(store, data.listing_captures(), data.watchlists())
    _, metrics_load = run_transform(store, Schedule(today))
    return metrics_load.read()


def trial_run(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Run all four jobs in test mode and count the rows and hours in each test table."""
    data = Dataset(spark, folder)
    store = create_scratch_store(data, test=True)
    run_extract(store, Feeds.of(data))
    run_transform(store, Schedule(today))

    def count_rows_and_hours(table: Hourly) -> DataFrame:
        hourly_counts = table.rows.groupBy(*table.stamp()).count()
        return hourly_counts.agg(
            coalesce(F.sum("count"), lit(0)).alias("row_count"),
            count("*").alias("hour_count"),
        )

    view_factories = {
        OBSERVATIONS: Hourly.observations,
        TITLES: Hourly.titles,
        FACTS: Hourly.snapshots,
        METRICS: Hourly.snapshots,
    }
    counts_by_table = {
        store.name_of(spec): count_rows_and_hours(make_view(store.table(spec).read()))
        for spec, make_view in view_factories.items()
    }
    return union_with_labels("table_name", counts_by_table)
