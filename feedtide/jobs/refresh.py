"""Incremental transform for batches of observations. Each hour is loaded once it has closed.

An hour closes when an observation for a later hour arrives; until then its rows stay in the raw
table. A post that changes community can be paired with a later fact from the same date, so this job
may revise metrics it wrote earlier. Hours loaded by any other job are never modified.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedtide.jobs.transform import Schedule, load_fact_hours
from feedtide.operators.backlog import Hourly
from feedtide.operators.gains import find_multi_community_posts
from feedtide.operators.incremental import metrics_of_hours
from feedtide.operators.relational import create_literal_df
from feedtide.runtime import materialize
from feedtide.schemas import BOOLEAN, DATE, INT, LONG, TEXT, build_schema
from feedtide.sources.store import FACTS, METRICS, OBSERVATIONS, Store
from feedtide.sources.table import Batch, Table, TableSpec

# The hours each batch must load, and whether the batch's writer owns their metrics.
CLOSED_HOURS = TableSpec(
    "closed_hours",
    build_schema(
        snapshotted_on=DATE,
        snapshotted_hour=INT,
        writer=TEXT,
        number=LONG,
        owned=BOOLEAN,
    ),
    day="snapshotted_on",
)


def refresh(
    store: Store, observations: DataFrame, batch: Batch, schedule: Schedule
) -> None:
    """Append a batch of observations, then write facts and metrics for the hours it closes.

    The closed hours are recorded before any other write, so a batch retried after an interruption
    processes the same hours. A batch that closes no hours leaves facts and metrics unchanged.
    """
    raw_table = store.table(OBSERVATIONS)
    if not raw_table.has_taken(batch):
        _record_closed_hours(
            store, Hourly.observations(observations).starts(), batch, schedule
        )
        # Rows arrive roughly in time order, so each task already holds only a few days.
        raw_table.append(observations, batch, rebalance=False)

    entries = store.table(CLOSED_HOURS).read_after(schedule.horizon)
    entries = entries.filter(col("writer") == batch.writer)
    if closed_hours := Hourly.snapshots(
        entries.filter(col("number") == batch.number)
    ).starts():
        facts_table = store.table(FACTS)
        load_fact_hours(
            store,
            facts_table,
            raw_table.read(_distinct_dates(closed_hours)),
            sorted(_find_missing_hours(facts_table, closed_hours)),
        )
        owned_hours = Hourly.snapshots(entries.filter("owned")).starts()
        _write_metrics(store, closed_hours, owned_hours, batch, schedule.bridge_days)


def _record_closed_hours(
    store: Store, incoming_hours: set[datetime], batch: Batch, schedule: Schedule
) -> None:
    if not incoming_hours:
        return
    raw_table = store.table(OBSERVATIONS)
    open_hours = sorted(
        Hourly.observations(raw_table.read(raw_table.days()[-1:])).starts()
    )[-1:]
    *ended_hours, _ = sorted({*incoming_hours, *open_hours})
    recent_hours = {start for start in ended_hours if start.date() > schedule.horizon}
    if closed_hours := _find_missing_hours(store.table(FACTS), recent_hours):
        owned_hours = _find_missing_hours(store.table(METRICS), closed_hours)
        rows = [
            (start.date(), start.hour, *batch, start in owned_hours)
            for start in closed_hours
        ]
        store.table(CLOSED_HOURS).append(
            create_literal_df(store.spark, CLOSED_HOURS.schema, rows), batch
        )


def _write_metrics(
    store: Store,
    closed_hours: set[datetime],
    owned_hours: set[datetime],
    batch: Batch,
    bridge_days: int,
) -> None:
    """Append metrics for newly closed hours this writer owns, and recompute affected owned hours."""
    metrics_table = store.table(METRICS)
    days = _distinct_dates(closed_hours)
    lookback_dates = {
        day - timedelta(days=offset)
        for day in days
        for offset in range(bridge_days + 1)
    }
    facts = store.table(FACTS).read(lookback_dates)
    stale_hours = {
        start for start in owned_hours - closed_hours if start.date() in days
    }
    if stale_hours:
        stale_hours &= _find_moved_post_hours(facts, closed_hours)
    if hours_to_write := sorted(
        _find_missing_hours(metrics_table, closed_hours & owned_hours) | stale_hours
    ):
        unchanged_metrics = Hourly.snapshots(
            metrics_table.read(_distinct_dates(stale_hours))
        ).outside(hours_to_write)
        with metrics_of_hours(facts, hours_to_write, bridge_days) as metrics:
            metrics_table.replace(
                _distinct_dates(stale_hours),
                unchanged_metrics.unionByName(metrics),
                batch,
            )


def _find_moved_post_hours(
    facts: DataFrame, closed_hours: set[datetime]
) -> set[datetime]:
    """Return the hours containing a multi-community post that has a fact in a closed hour."""
    new_facts = Hourly.snapshots(facts).during(sorted(closed_hours))
    moved_posts = find_multi_community_posts(facts, "post_id").join(
        new_facts, "post_id", "left_semi"
    )
    # Materialize the moved posts so Spark knows their size and can broadcast them when small.
    moved_post_facts = facts.join(
        materialize(moved_posts, "movers"), "post_id", "left_semi"
    )
    return Hourly.snapshots(moved_post_facts).starts()


def _find_missing_hours(table: Table, hour_starts: set[datetime]) -> set[datetime]:
    return (
        hour_starts
        - Hourly.snapshots(table.read(_distinct_dates(hour_starts))).starts()
    )


def _distinct_dates(hour_starts: set[datetime]) -> set[date]:
    return {start.date() for start in hour_starts}
