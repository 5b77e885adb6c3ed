"""Helpers for fault injection and physical plan inspection."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from feedtide.sources.manifest import Manifest


@contextmanager
def stopping_before_commit(table_name: str) -> Iterator[None]:
    """Inject a failure between a table's file write and commit, and expect the block to raise."""
    original_publish = Manifest.publish

    def publish_or_fail(manifest, table_dir):
        if table_dir.path.endswith(f"/{table_name}") and manifest.loads:
            raise RuntimeError("stopped by the test")
        original_publish(manifest, table_dir)

    with patch.object(Manifest, "publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def written_plans(folder_name: str) -> Iterator[list[str]]:
    """Capture the physical plans of DataFrames written as Parquet anywhere under ``folder_name``."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path):
        if f"/{folder_name}/" in f"{path}/":
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans
