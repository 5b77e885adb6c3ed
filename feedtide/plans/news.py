"""Plans that analyse headlines and their relationship to posts."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.reports import cross_feed, estimates, front_pages, stories
from feedtide.sources.dataset import Dataset


def headline_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the duration of each headline session (a continuous appearance on a front page)."""
    return front_pages.compute_headline_sessions(Dataset(spark, folder).titles())


def headline_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Compute title churn between consecutive fetches of each front page."""
    return front_pages.compute_title_churn(Dataset(spark, folder).titles())


def standing_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find boilerplate labels that a site's selector rules extract along with its headlines."""
    return front_pages.find_boilerplate_titles(Dataset(spark, folder).titles())


def headline_rewrites(spark: SparkSession, folder: str) -> DataFrame:
    """Find rewrites, where a title disappears from a front page just as a similar one appears."""
    return front_pages.find_rewrites(Dataset(spark, folder).titles())


def headline_rewrite_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each rewritten headline back through its edits to the original."""
    return front_pages.build_rewrite_chains(Dataset(spark, folder).titles())


def headline_syndication(spark: SparkSession, folder: str) -> DataFrame:
    """Find headlines shared by multiple sites, with the first publisher and the others' lag."""
    return stories.compute_syndication(Dataset(spark, folder).titles())


def site_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sites by how often other sites, weighted by influence, republish their headlines."""
    return stories.compute_site_influence(Dataset(spark, folder).titles())


def story_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster headlines into news stories and report each story's coverage and duration."""
    return stories.cluster_stories(Dataset(spark, folder).titles())


def trending_headline_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twenty trending terms in each day's new headlines."""
    return stories.find_trending_terms(Dataset(spark, folder).titles())


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each day's most frequent front-page terms, weighted by time on the page."""
    return estimates.find_frequent_terms(Dataset(spark, folder).titles())


def headline_post_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find posts that match a headline, with their posting lag and engagement."""
    data = Dataset(spark, folder)
    return cross_feed.find_reposted_headlines(data.listing_captures(), data.titles())


def news_engagement_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each community's comment activity with the volume of new headlines."""
    data = Dataset(spark, folder)
    return cross_feed.compute_news_correlation(data.facts(), data.titles())
