"""Tests for the extract job. All responses and pages, including malformed ones, are synthetic."""

import pytest

from feedtide import schemas
from feedtide.jobs.extract import Feeds, StrictLoadError, run_extract
from feedtide.operators import listings, pages
from feedtide.sources.raw_files import create_watchlist
from feedtide.sources.store import OBSERVATIONS, REJECTED_LISTINGS, TITLES, Store
from tests.support.compare import to_sorted_tuples
from tests.support.faults import stopping_before_commit
from tests.support.rows import (
    body,
    make_df,
    make_listing_capture,
    parse_date,
    make_page_capture,
    make_post,
    site_list,
)


def make_feeds(spark, listing_rows=(), page_rows=(), watchlist="a"):
    return Feeds(
        make_df(spark, schemas.LISTING_CAPTURE_SCHEMA, list(listing_rows)),
        create_watchlist(spark, watchlist),
        make_df(spark, schemas.PAGE_CAPTURE_SCHEMA, list(page_rows)),
        make_df(
            spark,
            schemas.SITE_LIST_SCHEMA,
            [site_list(2, r=[["h2", 0]]), site_list(1, s=[["h2", 0]])],
        ),
    )


def read_column(store, spec, column_name):
    return [
        value
        for (value,) in to_sorted_tuples(store.table(spec).read().select(column_name))
    ]


def parse_listing_bodies(spark, *bodies, **options):
    captures = [
        make_listing_capture(i, response_body) for i, response_body in enumerate(bodies)
    ]
    return listings.parse_listings(
        make_df(spark, schemas.LISTING_CAPTURE_SCHEMA, captures), **options
    )


def test_posts_are_ranked_timestamped_and_enriched(spark):
    first_post = make_post(
        "p1",
        ups=100,
        upvote_ratio=0.8,
        created_utc=1704067200.9,
        num_comments=4,
        downs=0,
    )
    second_post = make_post(
        "p2", ups="many", upvote_ratio=1, crosspost=[{"ups": 3, "num_comments": 9}]
    )
    common_fields = (0, parse_date("03-30"), "10:08:00", "a")
    created_at = "2024-01-01 00:00:00"
    assert to_sorted_tuples(
        listings.observations(
            parse_listing_bodies(spark, body(first_post, second_post))
        )
    ) == [
        (*common_fields, "p1", 100, 25, 1704067200.9, 0.8, 4, None, 1, created_at),
        (
            *common_fields,
            "p2",
            None,
            None,
            1704067200.0,
            1.0,
            None,
            None,
            2,
            created_at,
        ),
    ]


@pytest.mark.parametrize("post_limit, kept", [(3, 3), (500, 100)])
def test_post_limit_keeps_only_latest_posts(spark, post_limit, kept):
    response_body = body(*[make_post(f"p{i}") for i in range(120)])
    posts = listings.explode_ranked_posts(
        parse_listing_bodies(spark, response_body, post_limit=post_limit)
    ).collect()
    assert [(row.post_rank, row.name) for row in posts] == [
        (i + 1, f"p{i}") for i in range(kept)
    ]


def test_rejected_records_include_each_failure_reason(spark):
    invalid_body = body(make_post("sound"), make_post(None, upvote_ratio=0))
    rejects_df = listings.get_all_rejects(
        parse_listing_bodies(
            spark, None, body(make_post("p"))[:-1], "{}", body(), invalid_body
        )
    )
    assert [row[:3] for row in to_sorted_tuples(rejects_df)] == [
        (0, 0, "no_body"),
        (1, 0, "not_json"),
        (2, 0, "no_children"),
        (4, 2, "no_name"),
        (4, 2, "zero_ratio"),
    ]


def test_titles_are_cleaned_deduplicated_and_in_rule_order(spark):
    html = (
        b'<h2>Second</h2><div class="big lede"> First\nline </div><h2 class="lede">A &amp; <b>B</b>'
        b"</h2><h2> </h2><h2></h2><h2>second</h2><h2>&nbsp;x\n\ny<!-- c --></h2>"
    )
    sites_df = make_df(
        spark,
        schemas.SITE_LIST_SCHEMA,
        [site_list(s=[[0, {"class": "lede"}], ["h2", 0]])],
    )
    captures_df = make_df(
        spark,
        schemas.PAGE_CAPTURE_SCHEMA,
        [make_page_capture(1, html), make_page_capture(2, html, site="S")],
    )
    titles = to_sorted_tuples(
        pages.extract_page_titles(captures_df, pages.parse_selector_rules(sites_df))
    )
    assert [row[-1] for row in titles] == [
        "First line",
        "A & B",
        "Second",
        "",
        "second",
        "x  y",
    ]


def test_retry_after_any_failed_commit_loads_exactly_once(spark, store):
    feeds = make_feeds(
        spark,
        [make_listing_capture(1, body(make_post("p1"))), make_listing_capture(2, "")],
        [make_page_capture(1, b"<h2>t</h2>")],
    )
    for table_name in (
        "post_observations_ledger",
        REJECTED_LISTINGS.name,
        OBSERVATIONS.name,
    ):
        with stopping_before_commit(table_name):
            run_extract(store, feeds)
    # Loading other captures must not make ledger entries from the failed runs appear committed.
    run_extract(
        store, make_feeds(spark, [make_listing_capture(3, body(make_post("p3")))])
    )
    with stopping_before_commit(TITLES.name):
        run_extract(store, feeds)
    run_extract(store, feeds)
    assert read_column(store, OBSERVATIONS, "name") == ["p1", "p3"]
    assert read_column(store, REJECTED_LISTINGS, "capture_id") == [2]
    assert read_column(store, TITLES, "title") == ["t"]


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("{", "capture 2 is unreadable: not_json"),
        (body(make_post("p", upvote_ratio=0)), "post 1 of capture 2 has no downs"),
        (
            body(make_post("p"), make_post("q", created_utc=None)),
            "post 2 of capture 2 has no created_at",
        ),
    ],
)
def test_strict_mode_failure_writes_nothing_and_skips_headlines(
    spark, store, text, complaint
):
    feeds = make_feeds(
        spark,
        [make_listing_capture(1, body(make_post("p"))), make_listing_capture(2, text)],
        [make_page_capture(1, b"<h2>t</h2>")],
    )
    with pytest.raises(StrictLoadError, match=complaint):
        run_extract(store, feeds, strict=True)
    assert store.table(OBSERVATIONS).days() == []
    assert store.table(TITLES).version == 0


def test_test_mode_loads_first_sources_into_prefixed_tables(spark, store):
    test_store = Store(spark, store.root, test=True)
    listing_captures = [
        make_listing_capture(i, body(make_post(name)), subreddit=name)
        for i, name in enumerate("aB")
    ]
    page_captures = [
        make_page_capture(1, b"<h2>t</h2>", site="r"),
        make_page_capture(2, b"<h2>t</h2>", site="s"),
    ]
    run_extract(
        test_store, make_feeds(spark, listing_captures, page_captures, watchlist="a,B")
    )
    assert read_column(test_store, OBSERVATIONS, "name") == ["B"]
    assert read_column(test_store, TITLES, "site") == ["s"]
    assert store.table(OBSERVATIONS).version == store.table(TITLES).version == 0
