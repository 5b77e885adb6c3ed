"""Plans for the extract stage: parsing the configuration and loading the two raw tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from feedtide.jobs.extract import (
    Feeds,
    ingest_headlines,
    ingest_posts,
    recover_headlines,
    run_extract,
)
from feedtide.operators import listings, pages
from feedtide.operators.backlog import Hourly
from feedtide.plans.workspace import union_with_labels, create_scratch_store
from feedtide.reports import polling, selectors
from feedtide.runtime import materialize
from feedtide.sources.dataset import Dataset
from feedtide.sources.merge import quarantine
from feedtide.sources.store import OBSERVATIONS, REJECTED_LISTINGS, TITLES
from feedtide.sources.table import Load


def watchlist_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct watched communities, sorted, with their matching capture counts."""
    data = Dataset(spark, folder)
    return polling.compute_watchlist_usage(data.watchlists(), data.listing_captures())


def site_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the site lists into an ordered table of selector rules."""
    return pages.flatten_rules(
        pages.parse_selector_rules(Dataset(spark, folder).site_lists())
    )


def selector_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the raw text of every element in a stored page that matches a selector rule."""
    data = Dataset(spark, folder)
    return pages.extract_element_texts(
        data.page_captures(), pages.parse_selector_rules(data.site_lists())
    )


def page_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each stored page's cleaned, deduplicated titles in rule order."""
    data = Dataset(spark, folder)
    return pages.extract_page_titles(
        data.page_captures(), pages.parse_selector_rules(data.site_lists())
    )


def listing_scan(
    spark: SparkSession, folder: str, post_limit: int = listings.MAX_POSTS
) -> DataFrame:
    """Return ranked posts and their titles from every parseable response, ignoring watchlists."""
    captures = Dataset(spark, folder).listing_captures().drop("http_status")
    parsed = listings.parse_listings(captures, list(listings.POST_FIELDS), post_limit)
    return listings.explode_ranked_posts(parsed)


def listing_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine unreadable responses and invalid posts with a reason, ignoring watchlists."""
    data = Dataset(spark, folder)
    table = create_scratch_store(data).table(REJECTED_LISTINGS)
    parsed = listings.parse_listings(data.listing_captures(), listings.REQUIRED_FIELDS)
    quarantine(table, listings.get_all_rejects(parsed))
    return table.read().drop(REJECTED_LISTINGS.day)


def post_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the watched communities' listing responses into a new raw post table."""
    data = Dataset(spark, folder)
    return ingest_posts(
        create_scratch_store(data), data.listing_captures(), data.watchlists()
    ).read()


def headline_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load each front page's distinct headlines into a new title table."""
    data = Dataset(spark, folder)
    return ingest_headlines(
        create_scratch_store(data), data.page_captures(), data.site_lists()
    ).read()


def headline_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles recovered by applying each redesigned site's best suggested rule."""
    data = Dataset(spark, folder)
    store = create_scratch_store(data, TITLES)
    captures = data.page_captures()
    site_lists = data.site_lists()
    ingest_headlines(store, captures, site_lists)
    rules = pages.parse_selector_rules(site_lists)
    suggested_rules = selectors.suggest_rules(captures, rules, data.titles())
    added_rules = materialize(selectors.select_best_rules(suggested_rules), "rules")
    return recover_headlines(store, captures, site_lists, added_rules).read()


def extract_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the extract on top of the existing raw tables and count the rows added per day."""
    data = Dataset(spark, folder)
    store = create_scratch_store(data, OBSERVATIONS, TITLES)
    post_load, title_load = run_extract(store, Feeds.of(data))
    growth_by_table = {
        OBSERVATIONS.name: _compute_daily_growth(
            data.observations(), post_load, source="subreddit"
        ),
        TITLES.name: _compute_daily_growth(data.titles(), title_load, source="site"),
    }
    return union_with_labels("table_name", growth_by_table)


def _compute_daily_growth(existing_df: DataFrame, load: Load, source: str) -> DataFrame:
    def count_by_day(df: DataFrame, count_alias: str, *extra_aggs: Column) -> DataFrame:
        day = col(load.table.spec.day).alias("day")
        return df.groupBy(day).agg(count("*").alias(count_alias), *extra_aggs)

    return (
        count_by_day(
            load.table.read(), "rows_after", count_distinct(source).alias("sources")
        )
        .join(count_by_day(existing_df, "rows_before"), "day", "left")
        .join(count_by_day(load.read(), "rows_added"), "day", "left")
        .fillna(0)
        .select("day", "rows_before", "rows_added", "rows_after", "sources")
    )


def extract_restart(
    spark: SparkSession, folder: str, stopped_on: date = date(2024, 3, 29)
) -> DataFrame:
    """Resume an extract interrupted between its two jobs and count the rows per hour.

    The first run reads only captures fetched before ``stopped_on``; the second reads all captures.
    """
    data = Dataset(spark, folder)
    store = create_scratch_store(data)
    feeds = Feeds.of(data)
    initial_captures = feeds.listing_captures.filter(
        col("fetched_at").cast("date") < stopped_on
    )
    ingest_posts(store, initial_captures, feeds.watchlists)
    run_extract(store, feeds)

    def count_by_hour(table: Hourly, distinct_col: str) -> DataFrame:
        return table.rows.groupBy(*table.stamp()).agg(
            count("*").alias("row_count"),
            count_distinct(distinct_col).alias("distinct_values"),
        )

    posts, titles = [store.table(spec).read() for spec in (OBSERVATIONS, TITLES)]
    counts_by_table = {
        OBSERVATIONS.name: count_by_hour(Hourly.observations(posts), "name"),
        TITLES.name: count_by_hour(Hourly.titles(titles), "title"),
    }
    return union_with_labels("table_name", counts_by_table)
