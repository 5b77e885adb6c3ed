"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import os
from dataclasses import replace
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from feedtide.schemas import METRIC_SCHEMA, OBSERVATION_SCHEMA
from feedtide.session import LARGE_STATE_SETTINGS
from feedtide.sources.dataset import Dataset
from feedtide.sources.store import (
    FACTS,
    METRICS,
    UNIDENTIFIED_OBSERVATIONS,
    OBSERVATIONS,
    TITLES,
)
from feedtide.streaming import headlines, hourly, ingest, milestones, monitors
from feedtide.streaming.landing import (
    LISTING_FEED,
    OBSERVATION_FEED,
    PAGE_FEED,
    TITLE_FEED,
    Landing,
)
from tests.support import awkward, brute_force
from tests.support.compare import (
    assert_same_rows,
    run_named_query,
    read_table_rows,
    to_sorted_tuples,
)
from tests.support.faults import configured, stopping_before_commit
from tests.support.rows import (
    make_arrow_table,
    parse_timestamp,
    body,
    make_scraped_titles,
    make_df,
    make_listing_capture,
    make_metric,
    make_observation,
    parse_date,
    make_post,
)


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    """Write a test dataset whose rows are not ordered by event time."""
    return awkward.write_dataset(
        tmp_path_factory.mktemp("archive"), **awkward.tables(seed=1)
    )


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


def write_landing_file(landing, feed, rows):
    path = Path(landing.inbox(feed).path, f"{uuid4().hex}.parquet")
    pq.write_table(make_arrow_table(feed.schema, rows), path)
    return path


@pytest.fixture
def run_disturbed(archive, landing, store):
    """Return a runner that streams the archive in two batches.

    The second batch fails once, just before its final commit, and is then retried.
    """

    def run(start_query, last_written_table, *feeds):
        for batch_index in (0, 1):
            for feed in feeds:
                write_landing_file(
                    landing, feed, read_table_rows(archive, feed.name)[batch_index::2]
                )
            if batch_index:
                with stopping_before_commit(last_written_table.name):
                    start_query(landing, store).awaitTermination()
            start_query(landing, store).awaitTermination()

    return run


def count_micro_batch_writes(start_query, landing, store, feed, rows):
    """Run one more micro-batch and return the number of rows written across all tables."""
    existing_files = set(Path(store.root).rglob("*.parquet"))
    write_landing_file(landing, feed, rows)
    start_query(landing, store).awaitTermination()
    new_files = set(Path(store.root).rglob("*.parquet")) - existing_files
    return sum(pq.read_metadata(path).num_rows for path in new_files)


def test_post_ingest(spark, archive, store, run_disturbed):
    start_query = partial(
        ingest.start_post_ingest, watchlists=Dataset(spark, archive).watchlists()
    )
    run_disturbed(start_query, OBSERVATIONS, LISTING_FEED)
    assert_same_rows(
        store.table(OBSERVATIONS).read(), run_named_query(archive, "post_ingest")
    )


def test_headline_ingest(spark, archive, store, run_disturbed):
    start_query = partial(
        ingest.start_headline_ingest, site_lists=Dataset(spark, archive).site_lists()
    )
    run_disturbed(start_query, TITLES, PAGE_FEED)
    expected = [
        (title,)
        for page in brute_force.parse_pages(archive)
        for title in page["titles"]
    ]
    assert_same_rows(store.table(TITLES).read().select("title"), expected)


def test_fact_upsert(archive, landing, store, run_disturbed):
    run_disturbed(hourly.start_fact_upsert, hourly.LIVE_FACTS, OBSERVATION_FEED)
    assert_same_rows(
        hourly.read_live_facts(store), run_named_query(archive, "latest_per_hour")
    )
    unidentified_rows = [
        row.values()
        for row in read_table_rows(archive, OBSERVATIONS.name)
        if row["name"] is None
    ]
    assert_same_rows(store.table(UNIDENTIFIED_OBSERVATIONS).read(), unidentified_rows)
    late_rows = [read_table_rows(archive, OBSERVATIONS.name)[0] | {"name": "late"}]
    assert (
        count_micro_batch_writes(
            hourly.start_fact_upsert, landing, store, OBSERVATION_FEED, late_rows
        )
        == 1
    )


def test_new_headlines(archive, landing, store, run_disturbed):
    run_disturbed(headlines.start_new_headlines, headlines.CORRECTIONS, TITLE_FEED)
    expected = run_named_query(archive, "title_debuts")
    assert_same_rows(headlines.read_first_sightings(store), expected)
    announcements_df = store.table(headlines.ANNOUNCEMENTS).read()
    assert_same_rows(
        announcements_df.select("site", "title"), expected.select(["site", "title"])
    )
    existing_rows = read_table_rows(archive, TITLES.name)
    late_rows = [*existing_rows, existing_rows[0] | {"title": "late"}]
    assert (
        count_micro_batch_writes(
            headlines.start_new_headlines, landing, store, TITLE_FEED, late_rows
        )
        == 1
    )


def test_capture_health(archive, store, run_disturbed):
    run_disturbed(
        monitors.start_capture_health, monitors.CAPTURE_HEALTH, LISTING_FEED, PAGE_FEED
    )
    assert_same_rows(
        monitors.capture_health(store), run_named_query(archive, "capture_health")
    )


def test_polling_sessions(archive, store, run_disturbed):
    run_disturbed(
        monitors.start_polling_sessions, monitors.POLLING_SESSIONS, OBSERVATION_FEED
    )
    assert_same_rows(
        monitors.polling_sessions(store), run_named_query(archive, "polling_sessions")
    )


def test_post_milestones(archive, landing, store, run_disturbed):
    run_disturbed(
        milestones.start_post_milestones, milestones.MILESTONE_REPORTS, OBSERVATION_FEED
    )
    assert_same_rows(
        milestones.read_reached_milestones(store),
        run_named_query(archive, "post_milestones"),
    )
    existing_rows = read_table_rows(archive, OBSERVATIONS.name)
    start_query = milestones.start_post_milestones
    late_rows = [*existing_rows, existing_rows[0] | {"name": "late", "ups": 100}]
    assert (
        count_micro_batch_writes(
            start_query, landing, store, OBSERVATION_FEED, late_rows
        )
        == 1
    )


def test_headline_post_matches(archive, landing, store, run_disturbed):
    run_disturbed(
        headlines.start_headline_post_matches,
        headlines.DAILY_MATCHES,
        LISTING_FEED,
        TITLE_FEED,
    )
    assert_same_rows(
        headlines.read_headline_post_matches(store),
        run_named_query(archive, "concurrent_headline_posts"),
    )
    match_date = store.table(headlines.DAILY_MATCHES).days()[0]
    late_rows = make_scraped_titles(f"{match_date:%m-%d}", "no post repeats this")
    start_query = headlines.start_headline_post_matches
    assert (
        count_micro_batch_writes(start_query, landing, store, TITLE_FEED, late_rows)
        == 1
    )


def test_late_title_matches_within_inclusive_two_hour_window_across_midnight(
    landing, store
):
    times = [
        "03-29 22:59:59.999999",
        "03-29 23:00",
        "03-30 03:00",
        "03-30 03:00:00.000001",
    ]
    listing_body = body(*[make_post("p", title="Ash, birch, elm & oak")] * 2)
    write_landing_file(
        landing,
        LISTING_FEED,
        [
            make_listing_capture(index, listing_body, time)
            for index, time in enumerate(times)
        ],
    )
    for titles in ([], make_scraped_titles("03-30 01:00", "ash birch elm oak")):
        write_landing_file(landing, TITLE_FEED, titles)
        headlines.start_headline_post_matches(landing, store).awaitTermination()
    assert [
        row[3:] for row in to_sorted_tuples(headlines.read_headline_post_matches(store))
    ] == [(parse_timestamp("03-29 23:00"), 2)]


def test_late_row_in_file_with_old_mtime_merges_sessions(landing, store):
    write_landing_file(
        landing,
        OBSERVATION_FEED,
        [make_observation("03-29 22:45", "p"), make_observation("03-30 01:45", "p")],
    )
    monitors.start_polling_sessions(landing, store).awaitTermination()
    assert monitors.polling_sessions(store).count() == 2
    os.utime(
        write_landing_file(
            landing, OBSERVATION_FEED, [make_observation("03-30 00:15", None)]
        ),
        (1e9, 1e9),
    )
    monitors.start_polling_sessions(landing, store).awaitTermination()
    assert to_sorted_tuples(monitors.polling_sessions(store)) == [
        ("a", parse_timestamp("03-29 22:45"), parse_timestamp("03-30 01:45"), 3)
    ]


def test_hourly_refresh_preserves_hours_written_by_other_jobs(spark, landing, store):
    existing_metrics_df = make_df(
        spark,
        METRIC_SCHEMA,
        [make_metric("03-30 03:00", 33), make_metric("03-30 09:00", 99)],
    )
    store.table(METRICS).append(existing_metrics_df)

    def refresh_and_get_versions(*times):
        rows = [make_observation(f"03-30 {time}", "p", int(time[:2])) for time in times]
        write_landing_file(landing, OBSERVATION_FEED, rows)
        hourly.start_hourly_refresh(
            landing, store, parse_date("03-31")
        ).awaitTermination()
        return store.table(FACTS).version, store.table(METRICS).version

    assert refresh_and_get_versions(
        "08:00", "09:00", "10:00", "11:00"
    ) == refresh_and_get_versions("11:30", "10:30")
    gains_df = store.table(METRICS).read().select("snapshotted_hour", "upvotes")
    assert_same_rows(gains_df, [(3, 33), (9, 99), (10, 1)])


def test_stream_with_trigger_interval_keeps_processing_new_files(landing, store):
    write_landing_file(
        landing, OBSERVATION_FEED, [make_observation("03-30 10:00", "p", 100)]
    )
    landing_with_interval = replace(landing, interval="100 milliseconds")
    with configured(landing.spark, LARGE_STATE_SETTINGS):
        query = milestones.start_post_milestones(landing_with_interval, store)
    try:
        query.processAllAvailable()
        late_df = make_df(
            landing.spark, OBSERVATION_SCHEMA, [make_observation("03-29 10:00", "p", 1)]
        )
        late_df.write.mode("append").parquet(landing.inbox(OBSERVATION_FEED).path)
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(milestones.read_reached_milestones(store)) == [
        ("p", 100, parse_timestamp("03-30 10:00"), 100, 86_400)
    ]
