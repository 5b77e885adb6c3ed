"""Edge-case tests for the reports, with inputs small enough to verify by hand."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedtide.operators import gains
from feedtide.reports import (
    communities,
    cross_feed,
    front_pages,
    polling,
    posts,
    stories,
)
from feedtide.schemas import (
    FACT_SCHEMA,
    LISTING_CAPTURE_SCHEMA,
    OBSERVATION_SCHEMA,
    TITLE_SCHEMA,
)
from feedtide.sources.raw_files import create_watchlist
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.rows import (
    parse_timestamp,
    body,
    make_fact,
    make_scraped_titles,
    make_df,
    make_listing_capture,
    make_observation,
    parse_date,
)


def hour(offset):
    return f"{parse_timestamp('03-01') + timedelta(hours=offset):%m-%d %H:%M}"


def make_comment_facts(community, hourly_gains):
    """Build fact rows for one post whose comment count increases by ``hourly_gains``."""
    running_totals = [sum(hourly_gains[:end]) for end in range(len(hourly_gains) + 1)]
    return [
        make_fact(hour(n), community, 1, community, comment_count=c)
        for n, c in enumerate(running_totals)
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(
            st.sampled_from([0, 1, 2, 23, 24, 71, 72, 96, 170]), st.integers(0, 5)
        ),
        st.none() | st.integers(-(2**31), 2**31 - 1),
        min_size=15,
    ),
    st.integers(1, 5),
)
def test_gain_implementations_match_when_posts_do_not_change_community(
    spark, upvotes, num_partitions
):
    rows = [
        make_fact(hour(n), f"p{p}", ups, [None, "a"][p % 2])
        for (n, p), ups in upvotes.items()
    ]
    facts_df = make_df(spark, FACT_SCHEMA, rows).repartition(num_partitions)
    key_cols = ["subreddit", "snapshotted_on", "snapshotted_hour"]
    metrics_df = gains.hourly_metrics(facts_df)
    assert_same_rows(gains.anchored_metrics(facts_df), metrics_df)
    totals_df = gains.compute_post_gains(facts_df).groupBy(*key_cols).sum("upvotes")
    assert_same_rows(totals_df, metrics_df.select(*key_cols, "upvotes"))


def test_spike_requires_z_score_strictly_above_three(spark):
    # The baseline has a mean of 10 and a standard deviation of exactly 1.
    baseline = [9, 11] * 6 + [10]
    rows = make_comment_facts("on it", [*baseline, 13]) + make_comment_facts(
        "above", [*baseline, 14]
    )
    rows += make_comment_facts("flat", [10] * 13 + [99]) + make_comment_facts(
        "too new", [*baseline[:11], 99]
    )
    spikes_df = communities.detect_comment_spikes(make_df(spark, FACT_SCHEMA, rows))
    assert to_sorted_tuples(spikes_df) == [
        ("above", parse_date("03-01"), 14, 14, 13, 10.0, 1.0, 4.0)
    ]


def test_baseline_window_excludes_spikes_older_than_one_week(spark):
    baseline = [9, 11] * 84
    rows = make_comment_facts(
        "remembers", [900, *baseline[1:], 20]
    ) + make_comment_facts("forgot", [900, *baseline, 20])
    spikes_df = communities.detect_comment_spikes(make_df(spark, FACT_SCHEMA, rows))
    assert to_sorted_tuples(spikes_df.select("subreddit", "baseline_hours")) == [
        ("forgot", 168)
    ]


def test_share_denominator_includes_gainers_pruned_from_salt_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr("feedtide.operators.relational.SALTS", 2)
    rows = [
        make_fact(hour(n), f"p{gain}", n * gain)
        for gain in range(-3, 21)
        for n in (0, 1)
    ]
    top_gainers_df = posts.rank_top_gainers(make_df(spark, FACT_SCHEMA, rows), places=2)
    expected = [(1, "p20", 20 / 210), (2, "p19", 19 / 210)]
    assert_same_rows(top_gainers_df.select("position", "post_id", "share"), expected)


def test_upvotes_at_six_hours_use_exact_or_interpolated_value(spark):
    readings = {
        "exact": {6: 10, 7: 99},
        "between": {5: 10, 9: 50},
        "gone early": {5: 70},
    }
    friday_midnight = 1709251200.0
    rows = [
        make_observation(hour(age), name, ups, created_utc=friday_midnight)
        for name, series in readings.items()
        for age, ups in series.items()
    ]
    assert to_sorted_tuples(
        posts.build_posting_time_profile(make_df(spark, OBSERVATION_SCHEMA, rows))
    ) == [("a", 5, 0, 2, 15.0)]


def test_correlation_is_null_for_constant_series(spark):
    facts_df = make_df(
        spark,
        FACT_SCHEMA,
        make_comment_facts("follows", [2, 4, 6])
        + make_comment_facts("constant", [5, 5, 5]),
    )
    titles = [
        row
        for n in (1, 2, 3)
        for row in make_scraped_titles(hour(n), *[f"{n}.{k}" for k in range(n)])
    ]
    correlations_df = cross_feed.compute_news_correlation(
        facts_df, make_df(spark, TITLE_SCHEMA, titles)
    ).filter("lag_hours = 0")
    assert_same_rows(
        correlations_df, [("constant", 0, 3, None), ("follows", 0, 3, 1.0)]
    )


def test_coverage_expects_every_hour_in_table_time_range(spark):
    captures = [
        make_listing_capture(1, body(), "03-01 21:59", subreddit="unwatched"),
        make_listing_capture(2, body(), "03-03 01:00"),
        make_listing_capture(3, None, "03-03 01:30"),
        make_listing_capture(4, None, "03-03 04:00"),
    ]
    watchlist_df = create_watchlist(spark, "a,never polled")
    assert to_sorted_tuples(
        polling.compute_capture_coverage(
            make_df(spark, LISTING_CAPTURE_SCHEMA, captures), watchlist_df
        )
    ) == [
        ("a", parse_date("03-01"), 0, 0, 3, 3),
        ("a", parse_date("03-02"), 0, 0, 24, 24),
        ("a", parse_date("03-03"), 1, 1, 3, 3),
    ]


def test_fetch_with_only_empty_title_ends_headline_sessions(spark):
    titles_df = make_df(
        spark,
        TITLE_SCHEMA,
        make_scraped_titles(hour(0), "t")
        + make_scraped_titles(hour(1), "")
        + make_scraped_titles(hour(9), "t", "u"),
    )
    assert [
        row[2:] for row in to_sorted_tuples(front_pages.compute_title_churn(titles_df))
    ] == [
        (3600, 0, 0, 1, 0),
        (8 * 3600, 0, 2, 0, 1),
    ]
    sessions_df = front_pages.compute_headline_sessions(titles_df).select(
        "title", "spell", "still_up"
    )
    assert to_sorted_tuples(sessions_df) == [
        ("t", 1, False),
        ("t", 2, True),
        ("u", 1, True),
    ]


@pytest.mark.parametrize("hours_apart, expected", [(24, ["", "in four"]), (6, [])])
def test_boilerplate_requires_80_percent_of_fetches_and_three_dates(
    spark, hours_apart, expected
):
    titles_by_fetch = [["", "in four", "in three"][: 5 - n] for n in range(5)]
    rows = [
        row
        for n, titles in enumerate(titles_by_fetch)
        for row in make_scraped_titles(hour(n * hours_apart), *titles)
    ]
    boilerplate_df = front_pages.find_boilerplate_titles(
        make_df(spark, TITLE_SCHEMA, rows * 2)
    )
    assert [row[1] for row in to_sorted_tuples(boilerplate_df)] == expected


def test_reverted_title_counts_as_rewrite_but_does_not_extend_chain(spark):
    versions = ["a b c d", "a b c e", "a b f e", "a b c e"]
    titles_df = make_df(
        spark,
        TITLE_SCHEMA,
        [make_scraped_titles(hour(n), title)[0] for n, title in enumerate(versions)],
    )
    assert front_pages.find_rewrites(titles_df).count() == 3
    assert to_sorted_tuples(front_pages.build_rewrite_chains(titles_df)) == [
        ("s", "a b c e", "a b c d", "a b c d", 1),
        ("s", "a b f e", "a b c e", "a b c d", 2),
    ]
    assert to_sorted_tuples(stories.cluster_stories(titles_df)) == [
        ("a b c d", 3, 1, parse_timestamp(hour(0)), parse_timestamp(hour(3)))
    ]
