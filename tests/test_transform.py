from random import Random

import pytest
from feedtide.operators import gains, incremental
from feedtide.operators.backlog import Hourly, missing_hours, collect_missing_hours
from feedtide.operators.facts import latest_per_hour
from feedtide.operators.relational import require_unique_key
from feedtide.schemas import FACT_SCHEMA, FACT_KEY, OBSERVATION_SCHEMA
from feedtide.sources.store import FACTS, METRICS
from tests.support import awkward
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.rows import (
    parse_timestamp,
    make_fact,
    make_df,
    make_observation,
    parse_date,
)


def read_upvote_gains(store):
    return to_sorted_tuples(
        store.table(METRICS).read().select("snapshotted_hour", "upvotes")
    )


def test_keeps_entire_latest_observation_per_post_and_hour(spark):
    rows = [
        make_observation("03-30 10:08", "latest not largest", 12),
        make_observation("03-30 10:59:59", "latest not largest", None),
        make_observation("03-30 11:00", "latest not largest", 15),
        make_observation("03-30 10:08", "moved", 5),
        make_observation("03-30 10:30", "moved", 6, "b"),
        make_observation("03-30 10:08", "ranked", 9, post_rank=3),
        make_observation("03-30 10:08", "ranked", 2, post_rank=4),
        make_observation("03-30 10:08", "tied", None),
        make_observation("03-30 10:08", "tied", 7),
        make_observation("03-30 10:08", None),
    ]
    facts_df = latest_per_hour(make_df(spark, OBSERVATION_SCHEMA, rows))
    assert to_sorted_tuples(
        facts_df.select("post_id", "snapshotted_hour", "subreddit", "upvote_count")
    ) == [
        ("latest not largest", 10, "a", None),
        ("latest not largest", 11, "a", 15),
        ("moved", 10, "b", 6),
        ("ranked", 10, "a", 9),
        ("tied", 10, "a", 7),
    ]


@pytest.mark.parametrize("metrics", [gains.hourly_metrics, gains.anchored_metrics])
def test_computes_gains_between_consecutive_subreddit_snapshots(spark, metrics):
    rows = [
        *[
            make_fact("03-01 10:00", post_id, upvotes)
            for post_id, upvotes in [("p1", 10), ("p2", 5), ("skips", 7)]
        ],
        *[
            make_fact("03-01 11:00", post_id, upvotes)
            for post_id, upvotes in [("p1", 15), ("p2", 3), ("new", 1)]
        ],
        *[
            make_fact("03-01 14:00", post_id, upvotes)
            for post_id, upvotes in [("p1", 20), ("skips", 50)]
        ],
        *[
            make_fact("03-01 23:00", "q", None, None),
            make_fact("03-02 00:00", "q", 4, None),
        ],
        *[
            make_fact("03-01 00:00", "r", 1, "71 hours"),
            make_fact("03-03 23:00", "r", 9, "71 hours"),
        ],
        *[
            make_fact("03-01 23:00", "s", 1, "49 hours"),
            make_fact("03-04 00:00", "s", 9, "49 hours"),
        ],
    ]
    assert [
        row[:5] for row in to_sorted_tuples(metrics(make_df(spark, FACT_SCHEMA, rows)))
    ] == [
        ("71 hours", parse_date("03-03"), 23, 1, 8),
        ("a", parse_date("03-01"), 11, 2, 3),
        ("a", parse_date("03-01"), 14, 1, 5),
        (None, parse_date("03-02"), 0, 1, None),
    ]


def test_only_anchored_metrics_match_posts_across_subreddits(spark):
    rows = [
        make_fact("03-01 10:00", "x", 10, "e"),
        make_fact("03-01 09:00", "y", 1, "f"),
        make_fact("03-01 11:00", "x", 14, "f"),
    ]
    facts_df = make_df(spark, FACT_SCHEMA, rows)
    assert to_sorted_tuples(gains.hourly_metrics(facts_df)) == []
    assert [row[:5] for row in to_sorted_tuples(gains.anchored_metrics(facts_df))] == [
        ("f", parse_date("03-01"), 11, 1, 4)
    ]


@pytest.mark.parametrize("broadcast_keys", [0, 10_000])
def test_incremental_metrics_match_full_recompute(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(incremental, "BROADCAST_KEYS", broadcast_keys)
    # Downsample the facts so that subreddits have different gaps between snapshots.
    facts_df = make_df(
        spark, FACT_SCHEMA, Random(0).sample(awkward.tables(0)["post_snapshots"], 700)
    )
    hour_starts = [
        parse_timestamp(f"03-{day:02d} {hour:02d}:00")
        for day in (3, 4, 8, 10)
        for hour in (0, 11, 23)
    ]
    expected_df = Hourly.snapshots(gains.anchored_metrics(facts_df)).during(hour_starts)
    with incremental.metrics_of_hours(
        facts_df, hour_starts, gains.BRIDGE_DAYS
    ) as metrics_df:
        assert len(to_sorted_tuples(expected_df)) > 10
        assert_same_rows(metrics_df, expected_df)


def test_skips_source_partitions_for_complete_days(spark):
    complete_day_rows = [make_fact(f"03-29 {hour:02d}:00", "p") for hour in range(24)]
    # The invalid timestamp fails the job if it is ever parsed.
    malformed_row = make_observation("03-29", "p") | {"apicall_time": "no time"}
    source_df = make_df(
        spark, OBSERVATION_SCHEMA, [malformed_row, make_observation("03-30 05:10", "p")]
    ).checkpoint()
    target = Hourly.snapshots(make_df(spark, FACT_SCHEMA, complete_day_rows))
    assert collect_missing_hours(
        Hourly.observations(source_df), target, parse_date("03-01")
    ) == [parse_timestamp("03-30 05:00")]


def test_lookback_window_has_exclusive_lower_bound_and_no_upper_bound(spark):
    observation_times = [
        "03-03 23:00",
        "03-04 00:00",
        "03-04 00:30",
        "03-30 10:00",
        "04-01 00:00",
    ]
    source = Hourly.observations(
        make_df(
            spark,
            OBSERVATION_SCHEMA,
            [make_observation(time, "p") for time in observation_times],
        )
    )
    target = Hourly.snapshots(
        make_df(
            spark,
            FACT_SCHEMA,
            [make_fact("03-30 10:00", "q", 1, "b"), make_fact("03-30 12:00", "q")],
        )
    )
    assert_same_rows(
        missing_hours(source, target, parse_date("03-31")),
        [(parse_date("03-04"), 0), (parse_date("04-01"), 0)],
    )


@pytest.mark.parametrize("second", ["p", None])
def test_duplicate_or_null_key_aborts_write(spark, store, second):
    facts_df = make_df(
        spark,
        FACT_SCHEMA,
        [make_fact("03-30 10:00", "p"), make_fact("03-30 10:30", second)],
    )
    with pytest.raises(Exception, match="repeated or null key"):
        store.table(FACTS).append(require_unique_key(facts_df, FACT_KEY))
    assert store.table(FACTS).days() == []
