"""Reports relating community activity to news headlines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    explode,
    lit,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from feedtide.functions import clock
from feedtide.operators.listings import parse_listings, explode_ranked_posts
from feedtide.operators.relational import salted_join
from feedtide.operators.titles import with_wording, compute_wording_spans
from feedtide.reports.communities import compute_hourly_comments
from feedtide.runtime import materialize

MAX_LAG_HOURS = 3
MIN_CORRELATED_HOURS = 3


def find_reposted_headlines(captures: DataFrame, titles: DataFrame) -> DataFrame:
    """Match posts to site headlines by wording, with each post's delay and peak upvotes."""
    observations = explode_ranked_posts(
        parse_listings(captures, ["name", "title", "ups", "created_utc"])
    )
    aggs = [F.min("created_utc").alias("created_utc"), F.max("ups").alias("ups")]
    # A post is observed many times with the same title. Deduplicate first to tokenize it only once.
    post_titles = (
        observations.dropna(subset=["name", "title"])
        .withColumn("created_utc", clock.floor_epoch_seconds(col("created_utc")))
        .groupBy("name", "title")
        .agg(*aggs)
    )
    posts = materialize(
        with_wording(post_titles).groupBy("name", "wording").agg(*aggs), "posts"
    )
    return salted_join(
        posts, compute_wording_spans(titles), ["wording"], spread_by="name"
    ).select(
        col("name").alias("post_id"),
        "wording",
        "site",
        clock.from_epoch_seconds("first_second").alias("headline_first_seen"),
        clock.from_epoch_seconds("created_utc").alias("posted_at"),
        (col("created_utc") - col("first_second")).alias("delay_seconds"),
        col("ups").alias("peak_upvotes"),
    )


def compute_news_flow(titles: DataFrame) -> DataFrame:
    """Compute ``news``, the new headlines per scraped site, for each epoch ``hour`` with fetches."""
    hour = clock.epoch_hour("scrape_date", clock.hour_of("scrape_time"))
    site_counts = titles.groupBy(hour.alias("hour")).agg(
        count_distinct("site").alias("sites")
    )
    by_headline = titles.filter(col("title") != "").groupBy("site", "title")
    new_counts = by_headline.agg(F.min(hour).alias("hour")).groupBy("hour").count()
    new_per_site = coalesce("count", lit(0)) / col("sites")
    return site_counts.join(new_counts, "hour", "left").select(
        "hour", new_per_site.alias("news")
    )


def compute_news_correlation(facts: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of hourly comments with news flow, per community and lag."""
    lags = explode(sequence(lit(0), lit(MAX_LAG_HOURS)))
    news = compute_news_flow(titles).withColumn("lag_hours", lags)
    # Safe to broadcast: a few rows per hour of history, regardless of site and title counts.
    lagged_news = broadcast(news.withColumn("hour", col("hour") + col("lag_hours")))
    both_vary = (F.min("comments") < F.max("comments")) & (
        F.min("news") < F.max("news")
    )
    is_defined = (count("*") >= MIN_CORRELATED_HOURS) & both_vary
    # F.corr raises if either column is constant, even in a branch that is not taken.
    stddev_product = stddev_pop("comments") * stddev_pop("news")
    pearson = try_divide(covar_pop("comments", "news"), stddev_product)
    return (
        compute_hourly_comments(facts)
        .join(lagged_news, "hour")
        .groupBy("subreddit", "lag_hours")
        .agg(count("*").alias("hours"), when(is_defined, pearson).alias("correlation"))
    )
