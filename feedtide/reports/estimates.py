"""Approximate dashboard metrics computed from small, mergeable sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    size,
    when,
    xxhash64,
)

from feedtide.functions import text
from feedtide.operators.gains import compute_one_hour_deltas

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_PRECISION = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

FREQUENT_TERM_MIN_SHARE = 0.0025


def build_post_sketches(observations: DataFrame) -> DataFrame:
    """Count non-null post names and build a HyperLogLog sketch of them per community and day."""
    # Hash the names first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("name"), SKETCH_PRECISION)
    return (
        observations.filter(col("name").isNotNull())
        .groupBy("subreddit", "apicall_date")
        .agg(count("*").alias("observations"), sketch.alias("sketch"))
    )


def estimate_posts_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct ``posts`` per community from ``start_date`` to ``end_date``, inclusive."""
    in_range = sketches.filter(col("apicall_date").between(start_date, end_date))
    return in_range.groupBy("subreddit").agg(
        _estimate_union_cardinality().alias("posts")
    )


def estimate_daily_and_weekly_posts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct posts for each day with a sketch and for the 7-day window ending on it."""
    is_same_day = col("days_later") == 0
    return (
        sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(
            "subreddit", date_add("apicall_date", "days_later").alias("apicall_date")
        )
        .agg(
            F.max(when(is_same_day, col("observations"))).alias("observations"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("posts_day"),
            _estimate_union_cardinality().alias("posts_7d"),
        )
        .filter(col("observations").isNotNull())
    )


def _estimate_union_cardinality() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))


def estimate_gain_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of hourly post upvote gains, by community and overall."""
    deltas = compute_one_hour_deltas(facts.filter(col("upvote_count").isNotNull()))
    summaries = deltas.rollup("subreddit").agg(
        (grouping("subreddit") == 1).alias("is_total"),
        count("*").alias("pairs"),
        percentile_approx("upvotes", [*QUANTILES.values()], QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return summaries.select("is_total", "subreddit", "pairs", *quantile_cols)


def find_frequent_terms(
    titles: DataFrame, min_share: float = FREQUENT_TERM_MIN_SHARE
) -> DataFrame:
    """Find the terms that account for at least ``min_share`` of all words scraped on a day.

    A headline repeats in every fetch until it is removed. Tokenizing each day's distinct titles
    once and weighting them by count is cheaper than adding every word to a sketch, and is exact.
    """
    title_counts = titles.groupBy("scrape_date", "title").count()
    total_words = F.sum(size(text.words("title")) * col("count"))
    daily_totals = title_counts.groupBy("scrape_date").agg(
        total_words.alias("total_words")
    )
    return (
        title_counts.select(
            "scrape_date", "count", explode(text.words("title")).alias("term")
        )
        .groupBy("scrape_date", "term")
        .agg(F.sum("count").alias("occurrences"))
        .join(broadcast(daily_totals), "scrape_date")  # one row per day
        .filter(col("occurrences") >= min_share * col("total_words"))
    )
