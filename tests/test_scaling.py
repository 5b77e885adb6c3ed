"""Tests for physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, spark_partition_id

from feedtide import runtime
from feedtide.operators import facts, gains, graph, listings, pages
from feedtide.operators.incremental import metrics_of_hours
from feedtide.operators.readings import aggregate_post_readings
from feedtide.operators.relational import (
    skew_safe_lookup,
    add_global_row_number,
    require_unique_key,
    salted_join,
)
from feedtide.reports.communities import with_day_rank
from feedtide.schemas import FACT_KEY
from feedtide.sources.dataset import Dataset
from feedtide.sources.store import FACTS, TITLES
from tests.support.compare import assert_same_rows
from tests.support.faults import configured, get_executed_plan
from tests.support.rows import parse_timestamp


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def data(spark, sample_data):
    return Dataset(spark, str(sample_data / "sf0.01"))


def get_max_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_responses_are_parsed_once_without_shuffle(spark, data):
    captures_df = spark.read.parquet(f"{data.folder}/listing_captures.parquet")
    plan = get_executed_plan(
        listings.observations(listings.parse_listings(captures_df)).filter("ups > 5")
    )
    assert "Exchange" not in plan
    assert not re.search(r"Filter .*from_json", plan)


def test_title_extraction_uses_single_arrow_udf_pass(data):
    titles_df = pages.extract_page_titles(
        data.page_captures(), pages.parse_selector_rules(data.site_lists())
    )
    assert re.findall(r"\w+EvalPython", get_executed_plan(titles_df)) == [
        "ArrowEvalPython"
    ]


def test_facts_are_partially_deduplicated_before_single_shuffle(data):
    plan = get_executed_plan(
        require_unique_key(facts.latest_per_hour(data.observations()), FACT_KEY)
    )
    _, pre_shuffle_plan = plan.split("Exchange hashpartitioning")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_metrics_shuffle_counters_once(data):
    plan = get_executed_plan(gains.anchored_metrics(data.facts()))
    assert len(re.findall(r"FileScan parquet \[[^]]*upvote_count", plan)) == 1
    assert plan.count("FileScan parquet") <= 2
    assert "post_created_at" not in plan


def test_metrics_for_one_day_scan_three_partitions(data, store):
    stored_df = store.table(FACTS).append(data.facts()).read()
    with metrics_of_hours(
        stored_df, [parse_timestamp(f"03-08 {hour:02d}:00") for hour in range(24)], 2
    ) as metrics_df:
        partition_filters = re.findall(
            r"PartitionFilters: \[.*?]", get_executed_plan(metrics_df)
        )
    assert partition_filters
    assert all(
        "2024-03-06,2024-03-07,2024-03-08" in predicate
        for predicate in partition_filters
    )


def test_large_date_partition_is_written_by_multiple_tasks(spark, store):
    titles_df = spark.range(200_000, numPartitions=8).selectExpr(
        "DATE '2024-03-01' AS scrape_date",
        "'10:00:00' AS scrape_time",
        "'s' AS site",
        "md5(string(id)) AS title",
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        assert len(store.table(TITLES).append(titles_df).read().inputFiles()) > 3


def test_single_hour_merge_parallelism_scales_with_row_count(spark, data, monkeypatch):
    monkeypatch.setattr("feedtide.operators.relational.MOST_RANGE_ROWS", 1000)
    hour_cols = {
        "snapshotted_on": lit(parse_timestamp("03-01").date()),
        "snapshotted_hour": lit(0),
    }
    stored_df = data.facts().withColumns(
        {"post_id": concat_ws("-", *FACT_KEY), **hour_cols}
    )
    merged_df = facts.merge_fact_rows(stored_df, data.observations().limit(0))
    assert get_max_task_share(merged_df) < 2000 / stored_df.count()
    assert_same_rows(merged_df.drop("merge_action"), stored_df)


def test_global_row_number_uses_multiple_partitions(spark):
    df = spark.range(20_000).selectExpr("'hot' AS source", "-id AS value")
    numbered_df = add_global_row_number(df, ["source", "value"])
    assert numbered_df.filter("position = value + 20000").count() == 20_000
    assert get_max_task_share(numbered_df) < 0.5


def test_skewed_post_readings_are_distributed_across_partitions(spark):
    observations_df = spark.range(60_000).selectExpr(
        "'p' AS name",
        "id AS ups",
        "date_add(DATE '2024-03-01', int(id div 1000)) AS apicall_date",
        "printf('10:%02d:%02d', id div 60 % 60, id % 60) AS apicall_time",
    )
    readings_df = aggregate_post_readings(
        observations_df,
        ["name"],
        [F.max("ups").alias("ups")],
        [F.max("ups").alias("peak")],
    )
    assert readings_df.filter("peak = 59999").count() == 60_000
    assert get_max_task_share(readings_df) < 0.3


def test_high_parallelism_colocates_small_communities_and_splits_skewed_one(
    spark, monkeypatch
):
    facts_df = spark.range(60_000).selectExpr(
        "if(id < 20000, 'hot', string(id div 200)) AS subreddit",
        "string(id div 2) AS post_id",
        "DATE '2024-03-01' AS snapshotted_on",
        "int(id % 2) AS snapshotted_hour",
        *[f"int(id) AS {counter}" for counter in gains.COUNTER_COLUMNS.values()],
    )
    hash_partitioned_df = gains.hourly_metrics(facts_df)
    monkeypatch.setattr("feedtide.operators.relational.FEW_PARTITIONS", 0)
    deltas_df = gains.compute_post_deltas(facts_df).filter("gap_hours = 1")
    assert get_max_task_share(deltas_df) < 0.25
    assert (
        deltas_df.select("subreddit", spark_partition_id()).distinct().count() < 201 + 8
    )
    assert_same_rows(gains.hourly_metrics(facts_df), hash_partitioned_df)


def test_salted_join_distributes_hot_key_across_partitions(spark):
    posts_df = spark.range(5000).selectExpr("'hot' AS wording", "id AS post")
    sites_df = spark.range(20).selectExpr("'hot' AS wording", "id AS site")
    joined_df = salted_join(posts_df, sites_df, ["wording"], spread_by="post")
    assert joined_df.count() == 100_000
    assert get_max_task_share(joined_df) < 0.25


def test_skew_safe_lookup_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "nullif(if(id % 3 = 0, 0, id), 1) AS key", "id"
    )
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_safe_lookup(skewed_df, lookup_df, "key", spread_by="id")
        assert get_max_task_share(joined_df) < 0.2
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))


def test_page_rank_teleport_transitions_are_balanced_across_partitions(spark):
    sites_df = spark.range(200_000).selectExpr("id AS node", "id")
    edges_df = sites_df.selectExpr("id AS source", "id % 1000 AS target", "1 AS weight")
    transitions_df = graph._build_transitions(
        sites_df, edges_df, 200_000, graph.DAMPING
    )
    assert get_max_task_share(transitions_df.repartition(64, "id")) < 1.3 / 64


def test_single_day_community_ranking_uses_multiple_partitions(spark):
    daily_df = spark.range(200_000).selectExpr(
        "string(id) AS subreddit",
        "1 AS day",
        "greatest(id div 100 - 999, 0) AS upvotes",
    )
    ranked_df = with_day_rank(daily_df)
    assert ranked_df.filter("day_rank = (1000 - upvotes) * 100 + 1").count() == 200_000
    assert get_max_task_share(ranked_df) < 0.25


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert runtime.scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
