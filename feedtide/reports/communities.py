"""Engagement per community over time.

Windows partitioned by community run on hourly or daily aggregates, so partition size depends on
the length of the history rather than on community activity.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    date_from_unix_date,
    date_sub,
    desc,
    explode,
    grouping,
    lit,
    sequence,
    sqrt,
    weekday,
)

from feedtide.functions import clock
from feedtide.operators import gains
from feedtide.operators.facts import snapshot_columns, snapshot_hour
from feedtide.operators.relational import salted_join
from feedtide.operators.turnover import compute_turnover
from feedtide.runtime import materialize

WEEK_DAYS = 7

SPIKE_BASELINE_HOURS = WEEK_DAYS * clock.DAY_HOURS
SPIKE_MIN_BASELINE = 12
SPIKE_DEVIATIONS = 3


def list_observed_hours(facts: DataFrame) -> DataFrame:
    """List each community's numbered snapshots with the preceding gap and its ``bridged`` flag."""
    snapshot_cols = ["subreddit", *snapshot_columns(col("hour"))]
    calendar = gains.build_snapshot_calendar(facts)
    return calendar.select(
        *snapshot_cols, "date_hour_rank", "posts", "gap_hours", "bridged"
    )


def compute_rollups(facts: DataFrame) -> DataFrame:
    """Aggregate gains by day and by week (starting Monday), per community and overall."""
    gain_sums = [F.sum(gain).alias(gain) for gain in gains.COUNTER_COLUMNS]
    daily_post_gains = (
        gains.compute_post_gains(facts)
        .groupBy("post_id", "subreddit", "snapshotted_on")
        .agg(count("*").alias("pairs"), *gain_sums)
    )
    day = col("snapshotted_on")
    period_starts = create_map(
        lit("day"), day, lit("week"), date_sub(day, weekday(day))
    )
    period_cols = ["grain", "period_start"]
    return (
        daily_post_gains.select("*", explode(period_starts).alias(*period_cols))
        .groupingSets(
            [[*period_cols, "subreddit"], period_cols], *period_cols, "subreddit"
        )
        .agg(
            (grouping("subreddit") == 1).alias("is_total"),
            F.sum("pairs").alias("pairs"),
            count_distinct("post_id").alias("posts"),
            *gain_sums,
        )
        .select(
            *period_cols,
            "is_total",
            "subreddit",
            "pairs",
            "posts",
            *gains.COUNTER_COLUMNS,
        )
    )


def build_leaderboard(facts: DataFrame) -> DataFrame:
    """Rank communities by daily upvote gain, with the rank change and a rolling 7-day total."""
    daily_totals = (
        gains.compute_snapshot_totals(facts.filter(col("subreddit").isNotNull()))
        .filter(col("upvotes").isNotNull())
        .groupBy("subreddit", clock.epoch_day(col("hour")).alias("day"))
        .agg(F.sum("upvotes").alias("upvotes"))
    )
    window = Window.partitionBy("subreddit").orderBy("day")
    previous_day_rank = F.max("day_rank").over(window.rangeBetween(-1, -1))
    return with_day_rank(daily_totals).select(
        date_from_unix_date("day").alias("snapshotted_on"),
        "subreddit",
        "upvotes",
        "day_rank",
        (previous_day_rank - col("day_rank")).alias("rank_change"),
        F.sum("upvotes")
        .over(window.rangeBetween(1 - WEEK_DAYS, 0))
        .alias("upvotes_7d"),
    )


def with_day_rank(daily_totals: DataFrame) -> DataFrame:
    """Add ``day_rank``: 1 plus the number of communities with more ``upvotes`` on that ``day``.

    Each window partition holds only a day's distinct totals. Their count is bounded by roughly the
    square root of the votes cast, regardless of the number of communities.
    """
    daily_totals = materialize(daily_totals, "daily-totals")
    tie_counts = daily_totals.groupBy("day", "upvotes").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("day").orderBy(desc("upvotes"))
    )
    rank = (cumulative_count - col("count") + 1).cast("int").alias("day_rank")
    ranks = tie_counts.select("day", "upvotes", rank)
    return salted_join(
        daily_totals, ranks, ["day", "upvotes"], spread_by="subreddit"
    ).drop("salt")


def compute_listing_turnover(facts: DataFrame) -> DataFrame:
    """Count the posts that stayed, entered, returned and departed between a community's snapshots.

    ``entry_upvotes`` sums the upvotes that new posts have on entry, which hourly gains exclude.
    """
    hourly_facts = facts.withColumn("hour", snapshot_hour())
    return compute_turnover(
        hourly_facts, "subreddit", "post_id", "hour", weight=col("upvote_count")
    ).select(
        "subreddit",
        *snapshot_columns(col("hour")),
        "stayed",
        "entered",
        "returned",
        "departed",
        col("entry_weight").alias("entry_upvotes"),
    )


def build_gap_filled_series(facts: DataFrame) -> DataFrame:
    """Return one row per community and hour, distributing gains evenly across snapshot gaps."""
    hour, gap = col("hour"), col("gap_hours")
    covered_hours = sequence(hour - coalesce(gap, lit(1)) + 1, hour)
    totals = gains.compute_snapshot_totals(facts.filter(col("subreddit").isNotNull()))
    return totals.withColumn("covered", explode(covered_hours)).select(
        "subreddit",
        clock.hour_start(col("covered")).alias("hour_start"),
        (col("covered") == hour).alias("observed"),
        (col("upvotes") / gap).alias("upvotes"),
        (col("comments") / gap).alias("comments"),
    )


def compute_hourly_comments(facts: DataFrame) -> DataFrame:
    """Sum the one-hour ``comments`` deltas per non-null community and ``hour``."""
    deltas = gains.compute_one_hour_deltas(
        facts.dropna(subset=["subreddit", "comment_count"])
    )
    return deltas.groupBy("subreddit", "hour").agg(F.sum("comments").alias("comments"))


def detect_comment_spikes(facts: DataFrame) -> DataFrame:
    """Find hours with a comment gain over three standard deviations above the prior week's mean.

    The comparison uses integer arithmetic, so rounding cannot misclassify an hour at the threshold.
    """
    window = Window.partitionBy("subreddit").orderBy("hour")

    def cumulative_sum(term: Column, lag_hours: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, -lag_hours)
        return coalesce(F.sum(term).over(frame), lit(0))

    def baseline_sum(term: Column) -> Column:
        """Subtract two cumulative sums, since a sliding window would re-sum a week for each row."""
        return cumulative_sum(term, 1) - cumulative_sum(term, 1 + SPIKE_BASELINE_HOURS)

    value = col("comments").cast("decimal(18, 0)")
    n = col("n")
    total = col("total")
    terms = {"n": lit(1), "total": value, "squares": value * value}
    sums = {name: baseline_sum(term) for name, term in terms.items()}
    baselines = compute_hourly_comments(facts).withColumns(sums)
    # n times the excess over the mean, and n(n - 1) times the sample variance.
    excess = n * value - total
    scaled_variance = n * col("squares") - total * total
    is_spike = (excess > 0) & (
        excess * excess * (n - 1) > SPIKE_DEVIATIONS**2 * n * scaled_variance
    )
    stddev = sqrt(scaled_variance.cast("double") / (n * (n - 1)))
    return baselines.filter(
        (n >= SPIKE_MIN_BASELINE) & (scaled_variance > 0) & is_spike
    ).select(
        "subreddit",
        *snapshot_columns(col("hour")),
        "comments",
        n.cast("int").alias("baseline_hours"),
        (total.cast("double") / n).alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        (excess.cast("double") / n / stddev).alias("z_score"),
    )
