"""Compute post and community gains between snapshots from hourly facts.

A community's *previous snapshot* is the latest earlier hour in which it has any fact, at most
``bridge_days`` dates back. This can differ from both the previous clock hour and a post's own
previous observation: outages are bridged, but a post that misses a snapshot has no gain when it
reappears.

Facts are never partitioned by community, since one community may hold much of the table and cause
skew. They are shuffled by post, which has at most one fact per hour. Windows partitioned by
community run only on hourly aggregates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lag,
    last,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from feedtide.functions import clock
from feedtide.operators.facts import snapshot_columns, snapshot_hour
from feedtide.operators.relational import join_null_safe, colocate_groups
from feedtide.schemas import METRIC_KEY, METRIC_MEASURES

# Maximum lookback, in calendar days, for a community's previous snapshot.
BRIDGE_DAYS = 2

PAIR_COUNT_COLUMN = "overlapping_posts_between_snapshots"

# Maps each gain column to the cumulative counter it is derived from.
COUNTER_COLUMNS = {
    "upvotes": "upvote_count",
    "downvotes": "downvote_count",
    "comments": "comment_count",
    "awards": "award_count",
}


def compute_post_deltas(facts: DataFrame) -> DataFrame:
    """Compute each fact's deltas from the previous fact for the same post and community.

    Adds the epoch ``hour``, ``gap_hours`` and the four gains; all except ``hour`` are null for a
    post's first fact. The result is partitioned for aggregation by community.
    """
    return _add_deltas(colocate_groups(facts, "subreddit", "post_id"))


def _add_deltas(facts: DataFrame) -> DataFrame:
    post_window = Window.partitionBy("post_id", "subreddit").orderBy("hour")
    gains = {
        gain: col(counter).cast("long") - lag(counter).over(post_window)
        for gain, counter in COUNTER_COLUMNS.items()
    }
    gap = col("hour") - lag("hour").over(post_window)
    return facts.withColumn("hour", snapshot_hour()).withColumns(
        {"gap_hours": gap, **gains}
    )


def compute_one_hour_deltas(facts: DataFrame) -> DataFrame:
    """Return post deltas between consecutive clock hours, which are true hourly rates."""
    return compute_post_deltas(facts).filter(col("gap_hours") == 1)


def build_snapshot_calendar(
    facts: DataFrame, bridge_days: int = BRIDGE_DAYS
) -> DataFrame:
    """Return each community's snapshot hours with their rank, post count and preceding gap."""
    community_window = Window.partitionBy("subreddit").orderBy("hour")
    return (
        facts.groupBy("subreddit", snapshot_hour().alias("hour"))
        .agg(count("*").alias("posts"))
        .withColumn("date_hour_rank", row_number().over(community_window))
        .withColumn("gap_hours", col("hour") - lag("hour").over(community_window))
        .withColumn("bridged", _is_bridged(bridge_days))
    )


def _is_bridged(bridge_days: int) -> Column:
    """Check whether ``hour - gap_hours`` is at most ``bridge_days`` dates before ``hour``."""
    max_gap_hours = clock.hour_of_day(col("hour")) + bridge_days * clock.DAY_HOURS
    return coalesce(col("gap_hours") <= max_gap_hours, lit(False))


def compute_post_gains(facts: DataFrame, bridge_days: int = BRIDGE_DAYS) -> DataFrame:
    """Return the post deltas measured from their community's previous snapshot."""
    join_keys = ["subreddit", "hour", "gap_hours"]
    bridged_snapshots = (
        build_snapshot_calendar(facts, bridge_days).filter("bridged").select(*join_keys)
    )
    bridged_deltas = _add_deltas(facts).filter(_is_bridged(bridge_days))
    return join_null_safe(bridged_deltas, bridged_snapshots, join_keys, "left_semi")


def compute_snapshot_totals(
    facts: DataFrame, bridge_days: int = BRIDGE_DAYS
) -> DataFrame:
    """Return ``gap_hours`` and the summed post gains per community and observed ``hour``.

    The measures are null for a snapshot without pairs. Unlike `compute_post_gains`, this needs no
    join: deltas are summed per gap length, and since no post can have been observed between its
    community's snapshots, only an hour's shortest gap can start at the previous snapshot.
    """
    return _aggregate_deltas(compute_post_deltas(facts), bridge_days)


def _aggregate_deltas(deltas: DataFrame, bridge_days: int) -> DataFrame:
    post_gap = when(_is_bridged(bridge_days), col("gap_hours")).alias("step")
    totals_by_gap = deltas.groupBy("subreddit", "hour", post_gap).agg(
        *_measure_aggregates()
    )
    community_window = Window.partitionBy("subreddit").orderBy(
        "hour", asc_nulls_last("step")
    )
    gap = col("gap_hours")
    measures = [
        when(col("step") == gap, col(name)).alias(name) for name in METRIC_MEASURES
    ]
    return (
        totals_by_gap.withColumn(
            "gap_hours", col("hour") - lag("hour").over(community_window)
        )
        .filter(gap.isNull() | (gap > 0))
        .select("subreddit", "hour", "gap_hours", *measures)
    )


def _measure_aggregates() -> list[Column]:
    return [
        count("*").alias(PAIR_COUNT_COLUMN),
        *[F.sum(gain).alias(gain) for gain in COUNTER_COLUMNS],
    ]


def hourly_metrics(facts: DataFrame, bridge_days: int = BRIDGE_DAYS) -> DataFrame:
    """Compute metric rows from posts present in two consecutive snapshots of a community."""
    return _to_metric_rows(compute_snapshot_totals(facts, bridge_days))


def _to_metric_rows(totals: DataFrame) -> DataFrame:
    paired = totals.filter(col(PAIR_COUNT_COLUMN).isNotNull())
    return paired.select("subreddit", *snapshot_columns(col("hour")), *METRIC_MEASURES)


def anchored_metrics(
    facts: DataFrame, bridge_days: int = BRIDGE_DAYS, calendar: DataFrame | None = None
) -> DataFrame:
    """Compute metric rows as the metric table defines them, including posts that change community.

    For each *anchor* date, every community's snapshots are numbered starting ``bridge_days`` dates
    earlier. A fact on the anchor date pairs with each fact of the same post in that range whose
    snapshot number is one lower. Within a community these are the same pairs as in
    `hourly_metrics`, so only the few multi-community posts need the join by snapshot number.

    If ``facts`` is a subset of the table, pass a ``calendar`` built from the unfiltered facts with
    `build_snapshot_calendar`.
    """
    if calendar is None:
        calendar = build_snapshot_calendar(facts)
    columns = [
        "post_id",
        "subreddit",
        "snapshotted_on",
        "snapshotted_hour",
        *COUNTER_COLUMNS.values(),
    ]
    # Within-community and cross-community pairs share this shuffle.
    by_post = (
        facts.filter(col("post_id").isNotNull()).select(*columns).repartition("post_id")
    )
    cross_community_metrics = (
        _build_cross_community_pairs(
            _filter_multi_community_facts(by_post),
            _number_snapshots_by_anchor(calendar, bridge_days),
        )
        .groupBy("subreddit", *snapshot_columns(col("hour")))
        .agg(*_measure_aggregates())
    )
    return (
        _to_metric_rows(_aggregate_deltas(_add_deltas(by_post), bridge_days))
        .unionByName(cross_community_metrics)
        .groupBy(*METRIC_KEY)
        .agg(*[F.sum(name).alias(name) for name in METRIC_MEASURES])
    )


def find_multi_community_posts(df: DataFrame, id_col: str) -> DataFrame:
    """Return the IDs in ``id_col`` with more than one ``subreddit``, counting null as a value."""
    memberships = (
        df.filter(col(id_col).isNotNull()).select(id_col, "subreddit").distinct()
    )
    return memberships.groupBy(id_col).count().filter(col("count") > 1).select(id_col)


def _filter_multi_community_facts(facts: DataFrame) -> DataFrame:
    """Keep the facts of posts that appear in more than one community."""
    post_window = Window.partitionBy("post_id").orderBy("subreddit")
    full_window = post_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_single_community = (
        first("subreddit")
        .over(full_window)
        .eqNullSafe(last("subreddit").over(full_window))
    )
    return (
        facts.withColumn("stays", is_single_community)
        .filter(~col("stays"))
        .drop("stays")
    )


def _build_cross_community_pairs(
    facts: DataFrame, snapshot_numbers: DataFrame
) -> DataFrame:
    hourly = facts.withColumn("hour", snapshot_hour())
    numbered = join_null_safe(hourly, snapshot_numbers, ["subreddit", "hour"], "inner")

    # A post has at most one fact per hour in the range, which bounds the collected list.
    previous_window = (
        Window.partitionBy("post_id", "anchor").orderBy("number").rangeBetween(-1, -1)
    )
    previous_facts = collect_list(struct("subreddit", *COUNTER_COLUMNS.values())).over(
        previous_window
    )
    previous = col("partner")
    gains = [
        (col(counter).cast("long") - previous[counter]).alias(gain)
        for gain, counter in COUNTER_COLUMNS.items()
    ]
    return (
        numbered.withColumn("partners", previous_facts)
        .filter(col("anchor") == clock.epoch_day(col("hour")))
        .withColumn("partner", explode("partners"))
        .filter(~previous["subreddit"].eqNullSafe(col("subreddit")))
        .select("subreddit", "hour", *gains)
    )


def _number_snapshots_by_anchor(calendar: DataFrame, bridge_days: int) -> DataFrame:
    """Assign each snapshot a ``number`` for every ``anchor`` day whose lookback includes it."""
    day = clock.epoch_day(col("hour"))
    anchor_window = Window.partitionBy("subreddit", "anchor").orderBy("hour")
    return (
        calendar.select("subreddit", "hour")
        .withColumn("anchor", explode(sequence(day, day + bridge_days)))
        .withColumn("number", row_number().over(anchor_window))
    )
