"""Tests that pages are sent to Python in Arrow batches of a few MB. All pages are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence

from feedtide.functions import markup
from feedtide.jobs import extract
from feedtide.operators import pages
from feedtide.reports import selectors
from feedtide.schemas import (
    LISTING_CAPTURE_SCHEMA,
    PAGE_CAPTURE_SCHEMA,
    SITE_LIST_SCHEMA,
    TITLE_SCHEMA,
    WATCHLIST_SCHEMA,
)
from feedtide.session import ARROW_BATCH_BYTES_SETTING
from tests.support.faults import configured
from tests.support.rows import (
    make_scraped_titles,
    make_df,
    make_page_capture,
    site_list,
)

PAGE_COUNT = 200
MAX_BYTES = 5 * 2**20


@pytest.fixture(autouse=True)
def parsers_that_refuse_large_batches(spark, monkeypatch):
    def with_batch_size_check(parse):
        def checked_parse(*columns: pa.Array) -> pa.Array:
            if columns[0].nbytes > MAX_BYTES and len(columns[0]) > 1:
                raise ValueError(f"{columns[0].nbytes} bytes of pages in one batch")
            return parse(*columns)

        return checked_parse

    for name in ("_select_batch", "_classes_batch"):
        monkeypatch.setattr(markup, name, with_batch_size_check(getattr(markup, name)))
    with configured(spark, {ARROW_BATCH_BYTES_SETTING: "64m"}):
        yield


@pytest.fixture
def captures(spark):
    """Return 20 MB of page captures in a single partition."""
    html = b"<h2>old</h2><!--" + b" " * 100_000 + b"--><p class=lede>new</p>"
    capture_ids = explode(sequence(lit(1), lit(PAGE_COUNT).cast("long")))
    return make_df(spark, PAGE_CAPTURE_SCHEMA, [make_page_capture(0, html)]).withColumn(
        "capture_id", capture_ids
    )


@pytest.fixture
def site_lists(spark):
    return make_df(spark, SITE_LIST_SCHEMA, [site_list(s=[["h2", 0]])])


def test_preserves_lower_session_batch_limit(spark, captures, site_lists):
    spark.conf.set(ARROW_BATCH_BYTES_SETTING, "1m")
    pages.apply_rules(captures, pages.parse_selector_rules(site_lists))
    assert spark.conf.get(ARROW_BATCH_BYTES_SETTING) == "1m"


def test_extract_reads_all_pages_in_small_batches(spark, store, captures, site_lists):
    listings_df = make_df(spark, LISTING_CAPTURE_SCHEMA, [])
    watchlists_df = make_df(spark, WATCHLIST_SCHEMA, [])
    feeds = extract.Feeds(listings_df, watchlists_df, captures, site_lists)
    _, titles = extract.run_extract(store, feeds)
    assert [row.title for row in titles.read().collect()] == ["old"] * PAGE_COUNT


def test_incremental_ingest_reads_new_pages_in_small_batches(
    store, captures, site_lists
):
    extract.ingest_headlines(store, captures.filter("capture_id = 1"), site_lists)
    titles = extract.ingest_headlines(store, captures, site_lists)
    assert [row.title for row in titles.read().collect()] == ["old"] * (PAGE_COUNT - 1)


def test_extracts_matches_in_small_batches_without_truncating_pages(
    spark, captures, site_lists
):
    large_page_df = make_df(
        spark,
        PAGE_CAPTURE_SCHEMA,
        [make_page_capture(0, b"<h2>" + b"x" * MAX_BYTES + b"</h2>")],
    )
    texts_df = pages.extract_element_texts(
        captures.union(large_page_df), pages.parse_selector_rules(site_lists)
    )
    lengths = sorted(
        length for (length,) in texts_df.select(F.length("element_text")).collect()
    )
    assert lengths == [3] * PAGE_COUNT + [MAX_BYTES]


def test_rules_are_suggested_and_replayed_in_small_batches(spark, store, captures):
    outdated_sites_df = make_df(spark, SITE_LIST_SCHEMA, [site_list(s=[["h3", 0]])])
    known_titles_df = make_df(spark, TITLE_SCHEMA, make_scraped_titles("03-01", "new"))
    suggestions_df = selectors.suggest_rules(
        captures, pages.parse_selector_rules(outdated_sites_df), known_titles_df
    )
    titles = extract.recover_headlines(
        store, captures, outdated_sites_df, selectors.select_best_rules(suggestions_df)
    )
    assert [row.title for row in titles.read().collect()] == ["new"] * PAGE_COUNT
