"""Track when each post first reaches 100, 1,000 and 10,000 upvotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions import clock
from feedtide.schemas import DATE, INT, TEXT, TIMESTAMP, build_schema
from feedtide.sources.store import Store
from feedtide.sources.table import Batch, TableSpec
from feedtide.streaming.landing import OBSERVATION_FEED, Landing, micro_batch_marker

MILESTONES = (100, 1_000, 10_000)

MILESTONE_REPORTS = TableSpec(
    "milestone_reports",
    build_schema(
        post_id=TEXT,
        milestone=INT,
        reached_at=TIMESTAMP,
        upvotes=INT,
        first_seen=TIMESTAMP,
        reached_on=DATE,
    ),
    day="reached_on",
)


def start_post_milestones(landing: Landing, store: Store) -> StreamingQuery:
    """Report each milestone when it is reached, and again if a late observation corrects it.

    The state store tracks each post's first observation, so micro-batches do not read any table.
    """

    def write_batch(changes: DataFrame, batch: Batch) -> None:
        store.table(MILESTONE_REPORTS).append(changes, batch)

    valid_rows = landing.stream(OBSERVATION_FEED).dropna(subset=["name", "ups"])
    observations = valid_rows.withColumns(
        {"second": OBSERVATION_FEED.second(), "arrival": micro_batch_marker()}
    )
    return landing.start_on_updates(
        _get_changed_reports(observations), store, MILESTONE_REPORTS, write_batch
    )


def read_reached_milestones(store: Store) -> DataFrame:
    """Return the time reached, upvotes and seconds since first seen per post and milestone."""
    reached_at = F.min("reached_at")
    seconds_tracked = clock.to_epoch_seconds(reached_at) - clock.to_epoch_seconds(
        F.min("first_seen")
    )
    reports = store.table(MILESTONE_REPORTS).read()
    return reports.groupBy("post_id", "milestone").agg(
        reached_at.alias("reached_at"),
        min_by("upvotes", struct("reached_at", -col("upvotes"))).alias("upvotes"),
        seconds_tracked.alias("seconds_tracked"),
    )


def _get_changed_reports(observations: DataFrame) -> DataFrame:
    """Return the milestone reports created or updated by the current micro-batch."""
    # The minimum struct is the earliest observation, with ties broken by most upvotes.
    sort_key = struct("second", (-col("ups").cast("long")).alias("negated"), "arrival")
    first_reached = [
        F.min(when(col("ups") >= threshold, sort_key)) for threshold in MILESTONES
    ]
    post_state = observations.groupBy(col("name").alias("post_id")).agg(
        F.min(struct("second", "arrival")).alias("first"),
        map_from_arrays(lit(list(MILESTONES)), array(*first_reached)).alias("levels"),
    )
    reached_at = clock.from_epoch_seconds("reached.second")
    return (
        post_state.select("*", explode("levels").alias("milestone", "reached"))
        .filter(col("reached").isNotNull())
        .filter(micro_batch_marker().isin(col("reached.arrival"), col("first.arrival")))
        .withColumns(
            {
                "reached_at": reached_at,
                "upvotes": (-col("reached.negated")).cast("int"),
                "first_seen": clock.from_epoch_seconds("first.second"),
                "reached_on": reached_at.cast("date"),
            }
        )
    )
