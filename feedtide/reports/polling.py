"""Reports on the coverage and polling frequency of the listing collectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    when,
)

from feedtide.functions import clock
from feedtide.operators.listings import (
    MAX_POSTS,
    parse_listings,
    filter_watched_captures,
    watched_names,
)
from feedtide.operators.relational import disable_broadcast, add_global_row_number
from feedtide.runtime import cached

_COMMUNITY_COLUMN = "requested_subreddit"


def compute_watchlist_usage(watchlists: DataFrame, captures: DataFrame) -> DataFrame:
    """Count mentions and captures per watched community, numbered by name in code-point order."""
    mentions = (
        watched_names(watchlists)
        .groupBy(_COMMUNITY_COLUMN)
        .agg(count("*").alias("mentions"))
    )
    capture_counts = captures.groupBy(_COMMUNITY_COLUMN).count()
    return (
        add_global_row_number(mentions, order=[_COMMUNITY_COLUMN])
        .join(capture_counts, _COMMUNITY_COLUMN, "left")
        .select(
            col(_COMMUNITY_COLUMN).alias("subreddit"),
            col("position").cast("int"),
            "mentions",
            coalesce("count", lit(0)).alias("captures"),
        )
    )


def compute_capture_coverage(captures: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Count captured, failed and missed hours per day for each watched community that was polled.

    Every hour between the first and last capture across all communities is expected. Each day's
    hours are stored as a bitmask, so only one row per community and day is shuffled.
    """
    watched_captures = filter_watched_captures(captures, watchlists)
    expected_masks = _build_expected_hour_masks(
        captures, watched_captures.select(_COMMUNITY_COLUMN).distinct()
    )
    fetch_hour_bit = clock.hour_bit(F.hour("fetched_at"))
    actual_masks = (
        parse_listings(watched_captures, fields=["name"])
        .groupBy(_COMMUNITY_COLUMN, col("fetched_at").cast("date").alias("day"))
        .agg(
            bit_or(fetch_hour_bit).alias("tried"),
            bit_or(when(col("fault").isNull(), fetch_hour_bit)).alias("captured"),
        )
    )
    expected = col("expected")
    tried = col("tried")
    captured = col("captured")
    gaps = split(F.bin(expected - captured), "0")
    return (
        expected_masks.join(actual_masks, [_COMMUNITY_COLUMN, "day"], "left")
        .fillna(0, ["tried", "captured"])
        .select(
            _COMMUNITY_COLUMN,
            "day",
            bit_count(captured).alias("captured_hours"),
            bit_count(tried - captured).alias("failed_hours"),
            bit_count(expected - tried).alias("missed_hours"),
            length(array_max(gaps)).alias("longest_gap"),
        )
    )


def _build_expected_hour_masks(
    captures: DataFrame, communities: DataFrame
) -> DataFrame:
    """Build the ``expected`` bitmask of hours in the captures' time range, per community and day."""
    hour = clock.epoch_hour(col("fetched_at").cast("date"), F.hour("fetched_at"))
    span = captures.agg(
        struct(F.min(hour).alias("first"), F.max(hour).alias("last"))
    ).scalar()
    first = col("span.first")
    last = col("span.last")
    day = col("day")
    start_hour = when(day == clock.epoch_day(first), first).otherwise(0)
    end_hour = when(day == clock.epoch_day(last), last).otherwise(clock.DAY_HOURS - 1)
    return (
        communities.withColumn("span", span)
        .withColumn(
            "day", explode(sequence(clock.epoch_day(first), clock.epoch_day(last)))
        )
        .select(
            _COMMUNITY_COLUMN,
            date_from_unix_date(day).alias("day"),
            (2 * clock.hour_bit(end_hour) - clock.hour_bit(start_hour)).alias(
                "expected"
            ),
        )
    )


def detect_listing_overflow(captures: DataFrame) -> DataFrame:
    """Compare each non-empty listing with its community's previous one.

    A full listing with no posts in common has overflowed: posts may have been missed between polls.
    Consecutive listings are matched by a self-join on row number, because a window would put all
    listings of a high-volume community in one task.
    """
    names = array_distinct(array_compact(col("posts")["name"]))
    parsed = parse_listings(captures, fields=["name"]).select(
        "capture_id",
        _COMMUNITY_COLUMN,
        "fetched_at",
        size("posts").alias("children"),
        names.alias("names"),
    )
    with cached(parsed.filter(col("children") > 0)) as listings:
        numbered = add_global_row_number(
            listings, order=[_COMMUNITY_COLUMN, "fetched_at", "capture_id"]
        )
    previous = numbered.select(
        _COMMUNITY_COLUMN,
        (col("position") + 1).alias("position"),
        col("capture_id").alias("previous_capture_id"),
        col("names").alias("previous_names"),
    )
    shared_count = size(array_intersect("names", "previous_names"))
    return numbered.join(
        disable_broadcast(previous), [_COMMUNITY_COLUMN, "position"]
    ).select(
        "capture_id",
        _COMMUNITY_COLUMN,
        "previous_capture_id",
        "children",
        shared_count.alias("shared_posts"),
        (size("names") - shared_count).alias("new_posts"),
        ((col("children") == MAX_POSTS) & (shared_count == 0)).alias("overflow"),
    )
