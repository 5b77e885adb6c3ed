"""Deduplicate raw observations into hourly facts: each post's latest state in each clock hour."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    first,
    lit,
    row_number,
    when,
)

from feedtide.functions import clock
from feedtide.operators.relational import range_partition_scan
from feedtide.schemas import DOUBLE, FACT_SCHEMA, FACT_KEY, SHORT, build_schema

# The fact schema plus two observation columns used as tie-breakers.
CANDIDATE_SCHEMA = build_schema(FACT_SCHEMA, post_rank=SHORT, created_utc=DOUBLE)

# Maps raw post table columns to their fact table names.
_FACT_COLUMN_MAPPING = {
    "apicall_date": "snapshotted_on",
    "apicall_time": "snapshotted_at",
    "name": "post_id",
    "ups": "upvote_count",
    "downs": "downvote_count",
    "num_comments": "comment_count",
    "total_awards_received": "award_count",
    "created_at": "post_created_at",
}

# Order observations from the same second by all other columns, so reruns are deterministic.
_TIE_BREAKERS = (
    "post_rank",
    "subreddit",
    "upvote_count",
    "downvote_count",
    "created_utc",
    "upvote_ratio",
    "comment_count",
    "award_count",
    "post_created_at",
)


def observed_hour() -> Column:
    """Return the epoch hour of an observation."""
    return clock.epoch_hour("apicall_date", clock.hour_of("apicall_time"))


def observed_second() -> Column:
    """Return the epoch second of an observation."""
    return clock.epoch_second("apicall_date", "apicall_time")


def snapshot_hour() -> Column:
    """Return the epoch hour of a fact or metric row."""
    return clock.epoch_hour("snapshotted_on", col("snapshotted_hour"))


def snapshot_columns(epoch_hour: Column) -> list[Column]:
    """Convert an epoch hour to the date and hour columns of a fact or metric row."""
    return [
        clock.epoch_hour_to_date(epoch_hour).alias("snapshotted_on"),
        clock.hour_of_day(epoch_hour).alias("snapshotted_hour"),
    ]


def get_unidentified_observations(observations: DataFrame) -> DataFrame:
    """Return the observations with a null post id, which cannot become facts."""
    return observations.filter(col("name").isNull())


def to_fact_candidates(observations: DataFrame) -> DataFrame:
    """Project observations with a non-null post id onto `CANDIDATE_SCHEMA`."""
    return (
        observations.filter(col("name").isNotNull())
        .withColumn("snapshotted_hour", clock.hour_of("apicall_time"))
        .withColumnsRenamed(_FACT_COLUMN_MAPPING)
        .select(*CANDIDATE_SCHEMA.names)
    )


def winners(rows: DataFrame) -> DataFrame:
    """Deduplicate candidates, keeping the entire latest row per post and hour.

    Spark applies the one-row group limit before and after the shuffle, so each input partition
    sends one row per key regardless of how many duplicates it has.
    """
    ranked = rows.withColumn("_place", row_number().over(_latest_first_window()))
    return ranked.filter(col("_place") == 1).drop("_place")


def _latest_first_window(*priority_columns: Column) -> WindowSpec:
    tie_breakers = [
        *priority_columns,
        *[asc_nulls_last(name) for name in _TIE_BREAKERS],
    ]
    return Window.partitionBy(*FACT_KEY).orderBy(desc("snapshotted_at"), *tie_breakers)


def _repartition_by_day(rows: DataFrame) -> DataFrame:
    """Range-partition to co-locate a post's rows for a day, whose repeated values compress well."""
    return range_partition_scan(rows, "snapshotted_on", "post_id", "snapshotted_hour")


def latest_per_hour(observations: DataFrame, by_day: bool = False) -> DataFrame:
    """Return the latest observation per post and hour as facts. Community is not part of the key.

    With ``by_day``, the result is partitioned so it can be written without another shuffle.
    """
    candidates = to_fact_candidates(observations)
    return winners(_repartition_by_day(candidates) if by_day else candidates).select(
        *FACT_SCHEMA.names
    )


def find_changed_days(
    stored_facts: DataFrame, observations: DataFrame
) -> dict[date, bool]:
    """Map each day `merge_fact_rows` would change to True if it has updates, False if insert-only.

    Only keys and timestamps are shuffled.
    """
    snapshot_time = col("snapshotted_at")
    is_stored = col("_stored")
    latest_times = (
        _union_merge_candidates(stored_facts, observations)
        .groupBy(*FACT_KEY)
        .agg(
            F.max(when(is_stored, snapshot_time)).alias("stored_at"),
            F.max(snapshot_time).alias("latest_at"),
        )
    )
    changes = latest_times.filter(
        col("stored_at").isNull() | (col("latest_at") > col("stored_at"))
    )
    return dict(changes.groupBy("snapshotted_on").agg(count("stored_at") > 0).collect())


def merge_fact_rows(stored_facts: DataFrame, observations: DataFrame) -> DataFrame:
    """Upsert the latest observations (see `latest_per_hour`) into the stored facts.

    A stored fact is replaced only by a strictly later observation. Adds a ``merge_action`` column.
    The result is partitioned so it can be written without another shuffle.
    """
    is_stored = col("_stored")
    latest_first = _latest_first_window(is_stored.desc())
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    action = when(is_stored, "kept").when(F.max(is_stored).over(full_window), "updated")
    keep_stored = when(is_stored, first(is_stored).over(full_window))
    flagged = _union_merge_candidates(stored_facts, observations).withColumns(
        {
            "merge_action": action.otherwise("inserted"),
            "_stays": keep_stored.otherwise(row_number().over(latest_first) == 1),
        }
    )
    return flagged.filter("_stays").select(*FACT_SCHEMA.names, "merge_action")


def _union_merge_candidates(
    stored_facts: DataFrame, observations: DataFrame
) -> DataFrame:
    incoming = to_fact_candidates(observations).withColumn("_stored", lit(False))
    existing = stored_facts.withColumn("_stored", lit(True))
    return _repartition_by_day(incoming.unionByName(existing, allowMissingColumns=True))
