"""Maintain a table of each post's latest known state using upserts.

The table is partitioned by first-seen date. Posts drop out of the listings within days, so a load
rewrites only the most recent partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, max_by, struct, when

from feedtide.functions import clock
from feedtide.operators.facts import latest_per_hour
from feedtide.schemas import (
    BOOLEAN,
    DATE,
    FACT_SCHEMA,
    FACT_KEY,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from feedtide.sources.merge import upsert
from feedtide.sources.store import Store
from feedtide.sources.table import TableSpec

_OBSERVATION_COLUMNS = (*FACT_KEY, "snapshotted_at")
_STATE_FIELDS = {
    column.name: column.dataType
    for column in FACT_SCHEMA
    if column.name not in _OBSERVATION_COLUMNS
}

POST_STATES = TableSpec(
    "post_states",
    build_schema(
        post_id=TEXT,
        first_seen=TIMESTAMP,
        last_seen=TIMESTAMP,
        **_STATE_FIELDS,
        from_stored_fact=BOOLEAN,
        first_seen_on=DATE,
    ),
    day="first_seen_on",
    key=("post_id",),
)


def load_facts(store: Store, facts: DataFrame) -> None:
    """Upsert stored facts into the state table. Facts override observations on timestamp ties."""
    upsert(
        store.table(POST_STATES),
        _aggregate_states(facts, from_stored_fact=True),
        _merge_states,
    )


def load_observations(store: Store, observations: DataFrame) -> None:
    """Upsert raw observations into the state table. Older ones can only update ``first_seen``."""
    states = _aggregate_states(latest_per_hour(observations), from_stored_fact=False)
    upsert(store.table(POST_STATES), states, _merge_states)


def read_current_states(store: Store) -> DataFrame:
    """Return one row per post with its first-seen and last-seen timestamps and latest state."""
    return store.table(POST_STATES).read().drop("from_stored_fact", "first_seen_on")


def _aggregate_states(facts: DataFrame, from_stored_fact: bool) -> DataFrame:
    snapshot_seconds = clock.epoch_second("snapshotted_on", "snapshotted_at")
    states = facts.groupBy("post_id").agg(
        clock.from_epoch_seconds(F.min(snapshot_seconds)).alias("first_seen"),
        clock.from_epoch_seconds(F.max(snapshot_seconds)).alias("last_seen"),
        max_by(struct(*_STATE_FIELDS), snapshot_seconds).alias("latest"),
        F.min("snapshotted_on").alias("first_seen_on"),
    )
    return states.select(
        "*", "latest.*", lit(from_stored_fact).alias("from_stored_fact")
    )


def _merge_states(stored: Column, incoming: Column) -> Column:
    def build_sort_key(row: Column) -> Column:
        sort_columns = ("last_seen", "from_stored_fact", *_STATE_FIELDS)
        return struct(*[row[name].alias(name) for name in sort_columns])

    merged = when(
        build_sort_key(incoming) > build_sort_key(stored), incoming
    ).otherwise(stored)
    for name in ("first_seen", "first_seen_on"):
        merged = merged.withField(name, least(stored[name], incoming[name]))
    return merged
