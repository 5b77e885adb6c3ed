import pytest

from feedtide.jobs import post_state
from feedtide.jobs.sketches import POST_SKETCHES, store_post_sketches
from feedtide.reports.estimates import estimate_posts_between
from feedtide.schemas import (
    FACT_SCHEMA,
    METRIC_SCHEMA,
    OBSERVATION_SCHEMA,
    TITLE_SCHEMA,
)
from tests.support.compare import to_sorted_tuples
from tests.support.rows import (
    parse_timestamp,
    make_fact,
    make_scraped_titles,
    make_df,
    make_metric,
    make_observation,
    parse_date,
)


def list_partition_files(store, spec, partition_date):
    return store.table(spec).read([parse_date(partition_date)]).inputFiles()


@pytest.mark.parametrize(
    "order, broadcast_keys", [("fof", 10), ("ofo", 10), ("ofo", 0)]
)
def test_post_states_are_independent_of_load_order_and_size(
    spark, store, monkeypatch, order, broadcast_keys
):
    monkeypatch.setattr("feedtide.sources.merge.BROADCAST_KEYS", broadcast_keys)
    facts_df = make_df(
        spark,
        FACT_SCHEMA,
        [make_fact("03-10 10:00", "tied", 1), make_fact("03-10 10:00", "newer", 1)],
    )
    observation_rows = [
        ("03-10 10:00", "tied", 2),
        ("03-01 09:00", "tied", 3),
        ("03-11 10:00", "newer", None),
    ]
    observations_df = make_df(
        spark, OBSERVATION_SCHEMA, [make_observation(*row) for row in observation_rows]
    )
    for load_type in order:
        if load_type == "f":
            post_state.load_facts(store, facts_df)
        else:
            post_state.load_observations(store, observations_df)
    assert [
        row[:5] for row in to_sorted_tuples(post_state.read_current_states(store))
    ] == [
        (
            "newer",
            parse_timestamp("03-10 10:00"),
            parse_timestamp("03-11 10:00"),
            "a",
            None,
        ),
        (
            "tied",
            parse_timestamp("03-01 09:00"),
            parse_timestamp("03-10 10:00"),
            "a",
            1,
        ),
    ]


def test_daily_sketches_stay_small_and_estimate_distinct_posts_in_range(spark, store):
    # Three days with 100,000 posts each; half of each day's posts overlap with the previous day.
    observations_df = spark.range(300_000).selectExpr(
        "'a' AS subreddit",
        "date_add(DATE '2024-03-01', int(id div 100000)) AS apicall_date",
        "string(id - id div 100000 * 50000) AS name",
    )
    for _ in range(2):
        store_post_sketches(store, observations_df)
    sketches_df = store.table(POST_SKETCHES).read()
    assert [len(row.sketch) < 17_000 for row in sketches_df.collect()] == [True] * 3
    estimate = (
        estimate_posts_between(sketches_df, parse_date("03-02"), parse_date("03-03"))
        .first()
        .posts
    )
    assert estimate == pytest.approx(150_000, rel=0.03)
