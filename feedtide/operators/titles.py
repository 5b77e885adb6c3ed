"""Aggregations of the title table shared by the headline reports.

A *fetch* is the set of titles scraped from a site at a given second. A site has at most one fetch
per second, so a window over its fetches is bounded by the length of the history, regardless of how
many titles they contain.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, max_by, row_number

from feedtide.functions import clock, text
from feedtide.operators.relational import with_expensive_column


def scraped_second() -> Column:
    """Return a title row's scrape time in epoch seconds."""
    return clock.epoch_second("scrape_date", "scrape_time")


def get_distinct_sightings(titles: DataFrame) -> DataFrame:
    """Return the distinct combinations of ``site``, ``title`` and ``second``."""
    return titles.select("site", "title", scraped_second().alias("second")).distinct()


def get_distinct_fetches(titles: DataFrame) -> DataFrame:
    """Return the distinct combinations of ``site`` and ``second``."""
    return titles.select("site", scraped_second().alias("second")).distinct()


def compute_title_spans(titles: DataFrame) -> DataFrame:
    """Return the ``first_second`` and ``last_second`` at which each title was seen on each site."""
    return titles.groupBy("site", "title").agg(
        F.min(scraped_second()).alias("first_second"),
        F.max(scraped_second()).alias("last_second"),
    )


def with_wording(df: DataFrame) -> DataFrame:
    """Add the normalized ``title`` as ``wording`` and drop rows where it is too short to match."""
    normalized = with_expensive_column(df, "wording", text.normalize_title("title"))
    return normalized.filter(text.is_headline("wording"))


def compute_wording_spans(titles: DataFrame) -> DataFrame:
    """Aggregate `compute_title_spans` by site and normalized title.

    Computing the spans first avoids tokenizing a title again for every fetch.
    """
    return (
        with_wording(compute_title_spans(titles))
        .groupBy("wording", "site")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
        )
    )


def sessionize_titles(titles: DataFrame) -> DataFrame:
    """Return one row per site, non-empty title and session of consecutive fetches containing it.

    ``gone_second`` is the time of the first fetch after the session, or null if there is none yet.
    """
    site_window = Window.partitionBy("site").orderBy("second")
    numbered_fetches = get_distinct_fetches(titles).withColumns(
        {
            "fetch": row_number().over(site_window),
            "next_second": lead("second").over(site_window),
        }
    )
    title_window = Window.partitionBy("site", "title").orderBy("fetch")
    is_session_start = ~lag("fetch").over(title_window).eqNullSafe(col("fetch") - 1)
    return (
        get_distinct_sightings(titles.filter(col("title") != ""))
        .join(numbered_fetches, ["site", "second"])
        .withColumn("begins", is_session_start.cast("int"))
        .withColumn("spell", F.sum("begins").over(title_window).cast("int"))
        .groupBy("site", "title", "spell")
        .agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            count("*").alias("fetches"),
            max_by("next_second", "second").alias("gone_second"),
        )
    )
