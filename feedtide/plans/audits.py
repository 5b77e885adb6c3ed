"""Plans that audit the collectors, the selector rules and the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedtide.operators.backlog import Hourly
from feedtide.operators.pages import parse_selector_rules
from feedtide.plans.workspace import TODAY, union_with_labels
from feedtide.reports import polling, quality, selectors
from feedtide.sources.dataset import Dataset
from feedtide.sources.store import FACTS, METRICS, OBSERVATIONS


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate and null keys that violate the hourly grain of each post table."""
    data = Dataset(spark, folder)
    check_keys = quality.key_violations
    return union_with_labels(
        "table_name",
        {
            OBSERVATIONS.name: check_keys(
                Hourly.observations(data.observations()), "name"
            ),
            FACTS.name: check_keys(Hourly.snapshots(data.facts()), "post_id"),
            METRICS.name: check_keys(
                Hourly.snapshots(data.metrics()), "subreddit", null_is_a_key=True
            ),
        },
    )


def unloaded_rows_audit(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Report observations that backfills skip because their hour is already loaded or too old."""
    data = Dataset(spark, folder)
    return quality.unloaded_observations(data.observations(), data.facts(), today)


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate, incomplete and implausible observations per day and community."""
    return quality.daily_quality(Dataset(spark, folder).observations())


def capture_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report captured, failed and missed hours per polled community and day."""
    data = Dataset(spark, folder)
    return polling.compute_capture_coverage(data.listing_captures(), data.watchlists())


def listing_overflow(spark: SparkSession, folder: str) -> DataFrame:
    """Detect where the 100-post response limit may have caused missed posts between polls."""
    return polling.detect_listing_overflow(Dataset(spark, folder).listing_captures())


def selector_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily match counts per selector rule and flag rules that have stopped matching."""
    data = Dataset(spark, folder)
    return selectors.compute_rule_health(
        data.page_captures(), parse_selector_rules(data.site_lists())
    )


def selector_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest replacement rules for redesigned pages, based on each site's known headlines."""
    data = Dataset(spark, folder)
    rules = parse_selector_rules(data.site_lists())
    return selectors.suggest_rules(data.page_captures(), rules, data.titles())
