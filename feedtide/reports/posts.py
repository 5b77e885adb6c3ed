"""Engagement per post over time.

Facts have at most one row per post and hour, which bounds the size of per-post window partitions.
Observations can contain any number of rows per post, so they are only ever aggregated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    desc,
    floor,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from feedtide.functions import clock
from feedtide.operators import gains
from feedtide.operators.facts import snapshot_hour
from feedtide.operators.readings import aggregate_post_readings
from feedtide.operators.relational import salt_bucket

MAX_AGE_HOURS = 48
PROFILE_AGE_HOURS = 6


def build_state_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each post, with a new version only when its state changes."""
    tracked_cols = ["subreddit", *gains.COUNTER_COLUMNS.values()]
    window = Window.partitionBy("post_id").orderBy("hour")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    states = facts.select(
        "post_id", snapshot_hour().alias("hour"), struct(*tracked_cols).alias("state")
    )
    states = states.withColumns(
        {
            "changed": ~col("state").eqNullSafe(lag("state").over(window)),
            "place": row_number().over(window),
            "end": count("*").over(full_window) + 1,
        }
    )
    return states.filter("changed").select(
        "post_id",
        row_number().over(window).alias("version"),
        clock.hour_start(col("hour")).alias("valid_from"),
        clock.hour_start(lead("hour").over(window)).alias("valid_to"),
        (coalesce(lead("place").over(window), "end") - col("place")).alias("snapshots"),
        "state.*",
    )


def compute_lifecycles(observations: DataFrame) -> DataFrame:
    """Summarize each post's observed period, deepest rank, and half-peak and peak upvote times."""
    max_aggs = [
        F.max(name).alias(name) for name in ("ups", "post_rank", "num_comments")
    ]
    named_observations = observations.filter(col("name").isNotNull())
    readings = aggregate_post_readings(
        named_observations,
        ["name"],
        per_second=max_aggs,
        per_post=[F.max("ups").alias("peak")],
    )
    second = col("second")
    ups = col("ups").cast("long")
    peak = col("peak")
    daily_stats = readings.groupBy("name", "day").agg(
        *max_aggs,
        F.min(second).alias("first_seen"),
        F.max(second).alias("last_seen"),
        bit_or(clock.hour_bit(floor(second / clock.HOUR_SECONDS))).alias("hours"),
        F.min(when(ups == peak, second)).alias("peak_at"),
        F.min(when(2 * ups >= peak, second)).alias("half_peak_at"),
    )
    return daily_stats.groupBy(col("name").alias("post_id")).agg(
        clock.from_epoch_seconds(F.min("first_seen")).alias("first_seen"),
        clock.from_epoch_seconds(F.max("last_seen")).alias("last_seen"),
        F.sum(bit_count("hours")).cast("int").alias("hours_seen"),
        F.max("post_rank").cast("int").alias("deepest_rank"),
        F.max("ups").alias("peak_upvotes"),
        clock.from_epoch_seconds(F.min("peak_at")).alias("peak_at"),
        clock.from_epoch_seconds(F.min("half_peak_at")).alias("half_peak_at"),
        F.max("num_comments").alias("peak_comments"),
    )


def rank_top_gainers(facts: DataFrame, places: int = 5) -> DataFrame:
    """Rank the top posts by upvote gain per community and day, with their share of positive gains.

    To limit skew, each group is first ranked and summed within salt buckets. Only each bucket's top
    posts enter the final ranking, and its first-ranked row contributes the bucket's total.
    """
    day_keys = ["subreddit", "snapshotted_on"]
    gainers = (
        gains.compute_post_gains(facts)
        .filter(col("upvotes").isNotNull())
        .groupBy(*day_keys, "post_id")
        .agg(F.sum("upvotes").alias("upvotes"), F.sum("comments").alias("comments"))
        .filter(col("upvotes") > 0)
    )

    def select_top_n(
        df: DataFrame, partition_cols: list[str], summand: Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(desc("upvotes"), "post_id")
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_cols = {
            "position": row_number().over(window),
            "total": F.sum(summand).over(full_window),
        }
        return df.withColumns(window_cols).filter(col("position") <= places)

    salted = gainers.withColumn("salt", salt_bucket("post_id"))
    candidates = select_top_n(salted, [*day_keys, "salt"], col("upvotes"))
    top_n = select_top_n(candidates, day_keys, when(col("position") == 1, col("total")))
    share = col("upvotes") / col("total")
    return top_n.select(
        *day_keys, "position", "post_id", "upvotes", "comments", share.alias("share")
    )


def compute_gains_by_age(facts: DataFrame) -> DataFrame:
    """Compute the mean and median hourly gain per community and post age in whole hours.

    The exact median is derived from a histogram of gains, so no group's values are ever collected.
    """
    created = clock.to_epoch_seconds(clock.parse_date_time(col("post_created_at")))
    with_age = facts.withColumn(
        "age", clock.epoch_second("snapshotted_on", "snapshotted_at") - created
    )
    deltas = gains.compute_one_hour_deltas(
        with_age.dropna(subset="upvote_count")
    ).filter(col("age") >= 0)
    age_hours = least(floor(col("age") / clock.HOUR_SECONDS), lit(MAX_AGE_HOURS))
    histogram = deltas.groupBy(
        "subreddit", age_hours.cast("int").alias("age_hours"), "upvotes"
    ).agg(
        count("*").alias("steps"),
        count("comments").alias("commented_steps"),
        F.sum("comments").alias("comments"),
    )
    window = Window.partitionBy("subreddit", "age_hours")
    cumulative_count = F.sum("steps").over(window.orderBy("upvotes"))
    total_count = F.sum("steps").over(window)
    histogram = histogram.withColumn("past_middle", 2 * cumulative_count - total_count)
    gain = col("upvotes")
    midpoint_offset = col("past_middle")
    middle_sum = F.min(when(midpoint_offset >= 0, gain)) + F.min(
        when(midpoint_offset > 0, gain)
    )
    return histogram.groupBy("subreddit", "age_hours").agg(
        F.sum("steps").alias("pairs"),
        (F.sum(gain * col("steps")) / F.sum("steps")).alias("mean_upvotes"),
        (middle_sum / 2).alias("median_upvotes"),
        try_divide(F.sum("comments"), F.sum("commented_steps")).alias("mean_comments"),
    )


def build_posting_time_profile(observations: DataFrame) -> DataFrame:
    """Compute mean upvotes at six hours of age, by community and by weekday and hour of creation.

    Each post's upvotes are linearly interpolated between its nearest readings around that age.
    """
    post_keys = ["subreddit", "name"]
    readings = aggregate_post_readings(
        observations.dropna(subset=[*post_keys, "ups", "created_utc"]),
        post_keys,
        per_second=[F.max("ups").cast("double").alias("ups")],
        per_post=[floor(F.min("created_utc")).alias("created")],
    )
    offset = col("second") - col("created") - PROFILE_AGE_HOURS * clock.HOUR_SECONDS
    offset_before = when(offset <= 0, offset)
    offset_after = when(offset >= 0, offset)
    nearest_readings = readings.groupBy(*post_keys, "created").agg(
        F.max(offset_before).alias("before"),
        max_by("ups", offset_before).alias("ups_before"),
        F.min(offset_after).alias("after"),
        min_by("ups", offset_after).alias("ups_after"),
    )
    weight = zeroifnull(try_divide(-col("before"), col("after") - col("before")))
    interpolated_ups = (
        col("ups_before") + (col("ups_after") - col("ups_before")) * weight
    )
    created_hour = floor(col("created") / clock.HOUR_SECONDS)
    return (
        nearest_readings.dropna(subset=["before", "after"])
        .groupBy(
            "subreddit",
            (weekday(clock.epoch_hour_to_date(created_hour)) + 1).alias("weekday"),
            clock.hour_of_day(created_hour).alias("hour_of_day"),
        )
        .agg(count("*").alias("posts"), avg(interpolated_ups).alias("mean_upvotes"))
    )
