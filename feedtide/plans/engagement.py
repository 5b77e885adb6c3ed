"""Plans that analyse community and post engagement."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.jobs.sketches import POST_SKETCHES, store_post_sketches
from feedtide.plans.workspace import create_scratch_store
from feedtide.reports import communities, estimates, posts
from feedtide.sources.dataset import Dataset


def community_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily and weekly gains, per community and overall."""
    return communities.compute_rollups(Dataset(spark, folder).facts())


def community_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank communities by upvotes gained each day."""
    return communities.build_leaderboard(Dataset(spark, folder).facts())


def listing_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Count the posts that stayed, entered, returned and departed between snapshots."""
    return communities.compute_listing_turnover(Dataset(spark, folder).facts())


def gap_spread_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled hourly series per community, distributing gains across outages."""
    return communities.build_gap_filled_series(Dataset(spark, folder).facts())


def engagement_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect hours in which a community's comments spike above its trailing-week baseline."""
    return communities.detect_comment_spikes(Dataset(spark, folder).facts())


def post_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse hourly facts into SCD Type 2 validity intervals, one version per post change."""
    return posts.build_state_history(Dataset(spark, folder).facts())


def post_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize when each post was listed, how far its rank dropped and when it peaked."""
    return posts.compute_lifecycles(Dataset(spark, folder).observations())


def top_gaining_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five posts by upvote gain per community and day."""
    return posts.rank_top_gainers(Dataset(spark, folder).facts())


def engagement_by_post_age(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each community's engagement decay curve: hourly gains by post age."""
    return posts.compute_gains_by_age(Dataset(spark, folder).facts())


def posting_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize upvotes six hours after posting, by community, posting weekday and hour."""
    return posts.build_posting_time_profile(Dataset(spark, folder).observations())


def approx_distinct_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and trailing-week distinct posts per community from stored daily sketches."""
    data = Dataset(spark, folder)
    store = create_scratch_store(data)
    store_post_sketches(store, data.observations())
    return estimates.estimate_daily_and_weekly_posts(store.table(POST_SKETCHES).read())


def approx_gain_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and tail quantiles of hourly post upvote gains, per community and overall."""
    return estimates.estimate_gain_quantiles(Dataset(spark, folder).facts())
