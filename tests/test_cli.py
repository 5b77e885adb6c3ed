import json
from pathlib import Path

import pytest

from feedtide.cli import main
from feedtide.jobs.post_state import read_current_states
from feedtide.sources.raw_files import read_listing_files
from feedtide.sources.store import METRICS, OBSERVATIONS, TITLES
from tests.support.compare import to_sorted_tuples
from tests.support.rows import body, make_post

TODAY_ARGS = ("--today", "2024-03-31")


@pytest.fixture
def collected(tmp_path):
    """Write raw captures (two subreddit polls, one front page) and return CLI args to load them."""
    files = {
        "a/20240330T100800.json": body(make_post("p", ups=10)),
        "a/20240330T110800.json": body(make_post("p", ups=14)),
        "the wire/20240330T100900-1.html": "<h2>Rain</h2><p>Snow</p>",
    }
    for name, content in files.items():
        (tmp_path / "captures" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "captures" / name).write_text(content)
    (tmp_path / "sites.json").write_text(
        json.dumps([{"name": "the wire", "rules": [["h2", 0]]}], indent=2)
    )
    config_args = ("--site-list", tmp_path / "sites.json", "--watchlist", "b,a")
    return "--raw-files", "--input", tmp_path / "captures", *config_args


@pytest.fixture
def run(spark, store):
    return lambda *args: main([*map(str, args), "--store", store.root], spark)


def read_upvote_gains(store):
    return to_sorted_tuples(
        store.table(METRICS).read().select("snapshotted_hour", "upvotes")
    )


@pytest.mark.parametrize(
    "extract_flag, transform_flag", [("test", "--test"), ("--test", "test")]
)
def test_accepts_test_mode_as_positional_or_flag(
    store, run, collected, extract_flag, transform_flag
):
    assert (
        run("extract", extract_flag, *collected)
        == run("transform", *TODAY_ARGS, transform_flag)
        == 0
    )
    table_names = {table_dir.name for table_dir in Path(store.root).iterdir()}
    assert {"test_post_observations", "test_subreddit_metrics"} <= table_names
    assert all(name.startswith("test_") for name in table_names)


def test_full_extract_backfills_captures_skipped_by_since(
    store, run, collected, tmp_path
):
    (tmp_path / "captures/a/20240331T000000.json").write_text(
        body(make_post("p", ups=19))
    )
    assert run("extract", "--since", "2024-03-31", *collected) == 0
    assert to_sorted_tuples(store.table(OBSERVATIONS).read().select("ups")) == [(19,)]
    assert store.table(TITLES).read().isEmpty()
    assert run("extract", *collected) == 0
    assert to_sorted_tuples(store.table(OBSERVATIONS).read().select("ups")) == [
        (10,),
        (14,),
        (19,),
    ]
    assert store.table(TITLES).read().count() == 1


def test_failed_job_logs_error_and_exits_nonzero(run, collected, tmp_path, caplog):
    # Simulate a truncated response.
    (tmp_path / "captures/a/20240330T120800.json").write_text('{"data": {"chil')
    assert run("extract", "--strict", *collected) == 1
    assert "is unreadable: not_json" in caplog.text


def test_validates_added_rules_and_recovers_headlines(store, run, collected, tmp_path):
    added_rules_path = tmp_path / "added.json"
    added_rules_path.write_text(json.dumps([{"name": "the wire", "rules": ["p", 0]}]))
    assert run("check-rules", "--site-list", added_rules_path) == 1
    added_rules_path.write_text(json.dumps([{"name": "the wire", "rules": [["p", 0]]}]))
    assert (
        run("recover-headlines", *collected[:-2], "--added-rules", added_rules_path)
        == 0
    )
    assert to_sorted_tuples(store.table(TITLES).read().select("title")) == [("Snow",)]


def test_stream_processes_backlog_and_terminates(
    spark, store, run, collected, tmp_path
):
    captures_df = read_listing_files(spark, str(tmp_path / "captures"))
    captures_df.write.parquet(str(tmp_path / "landing" / "listing_captures"))
    options = (
        "--landing",
        tmp_path / "landing",
        "--watchlist",
        "a",
        "--files-per-batch",
        1,
    )
    assert run("stream", "posts", *options) == 0
    assert to_sorted_tuples(store.table(OBSERVATIONS).read().select("ups")) == [
        (10,),
        (14,),
    ]
