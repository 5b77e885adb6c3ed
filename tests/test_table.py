from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from feedtide.schemas import FACT_SCHEMA, TITLE_SCHEMA
from feedtide.sources.manifest import ConcurrentWriteError
from feedtide.sources.store import TITLES
from feedtide.sources.table import Batch
from tests.support.faults import stopping_before_commit
from tests.support.rows import make_scraped_titles, make_df, parse_date


@pytest.fixture
def titles(spark):
    return lambda scraped_at, title: make_df(
        spark, TITLE_SCHEMA, make_scraped_titles(scraped_at, title)
    )


def read_titles(store):
    return sorted(row.title for row in store.table(TITLES).read().collect())


def test_create_is_idempotent(store, titles):
    assert store.table(TITLES).create().read().dtypes == titles("03-01", "a").dtypes
    store.table(TITLES).append(titles("03-01", "a"))
    assert store.table(TITLES).create().version == 2
    assert read_titles(store) == ["a"]


def test_append_matches_columns_by_name_and_preserves_existing_rows(store, titles):
    for hour, title in enumerate(["", "a", "a", "b", "c"]):
        store.table(TITLES).append(
            titles(f"03-01 0{hour}:00", title).select(*TITLE_SCHEMA.names[::-1])
        )
    assert read_titles(store) == ["", "a", "a", "b", "c"]


def test_partition_overwrite_preserves_other_partitions_and_reader_snapshots(
    store, titles
):
    table = store.table(TITLES)
    snapshot_df = table.append(
        titles("03-01", "old").union(titles("03-02", "other"))
    ).read()
    table.replace([parse_date("03-01")], titles("03-01", "new"))
    assert read_titles(store) == ["new", "other"]
    assert sorted(row.title for row in snapshot_df.collect()) == ["old", "other"]
    assert [Path(folder).name for folder in store.unused_folders()] == [
        "scrape_date=2024-03-01"
    ]


def test_read_after_prunes_partitions(store, titles):
    table = store.table(TITLES)
    table.append(titles("03-01", "a").union(titles("03-02", "b")))
    (path,) = table.read_after(parse_date("03-01")).inputFiles()
    assert "/scrape_date=2024-03-02/" in path


def test_uncommitted_write_is_not_visible_to_readers(store, titles):
    store.table(TITLES).append(titles("03-01", "old"))
    with stopping_before_commit(TITLES.name):
        store.table(TITLES).replace([parse_date("03-01")], titles("03-01", "new"))
    assert read_titles(store) == ["old"]
    assert len(store.unused_folders()) == 1


def test_append_is_idempotent_per_writer_and_batch(store, titles):
    for writer, batch_id in [("x", 0), ("x", 0), ("y", 0), ("x", 1), ("x", 0)]:
        store.table(TITLES).append(
            titles("03-01", f"{writer}{batch_id}"), Batch(writer, batch_id)
        )
    assert read_titles(store) == ["x0", "x1", "y0"]


def test_second_concurrent_writer_fails(store, titles):
    first_writer = store.table(TITLES)
    second_writer = store.table(TITLES)
    first_writer.append(titles("03-01", "first"))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(titles("03-01", "second"))
    assert read_titles(store) == ["first"]


def test_rejects_schema_mismatch(store):
    store.table(TITLES).create()
    with pytest.raises(ValueError, match="holds struct<scrape_date"):
        store.table(replace(TITLES, schema=FACT_SCHEMA))


def test_rejects_null_partition_date(store, titles):
    null_date_df = titles("03-01", "a").withColumn(
        "scrape_date", lit(None).cast("date")
    )
    with pytest.raises(ValueError, match="needs a valid scrape_date"):
        store.table(TITLES).append(null_date_df)
    assert read_titles(store) == []
