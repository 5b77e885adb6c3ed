"""Helpers for shared scratch space, materialization, caching and parallelism."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from feedtide.session import is_local
from feedtide.sources.files import get_file_size

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_ROW_GROUP_BYTES = 64 * 2**20

Item = TypeVar("Item")
Result = TypeVar("Result")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is accessible to all executors and survives executor loss."""
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if base_dir:
        return f"{base_dir.rstrip('/')}/{label}-{uuid4().hex}"
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that the cluster shares"
        )
    return local_temp_path(label)


def local_temp_path(label: str) -> str:
    """Return a unique local path that is cleaned up on process exit. For local sessions only."""
    return f"{_get_local_temp_dir().name}/{label}-{uuid4().hex}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="feedtide-", ignore_cleanup_errors=True)


def materialize(
    rows: DataFrame, label: str, into: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, in session ``into`` if given.

    This truncates the lineage in a way that survives executor loss, keeps generated IDs stable, and
    gives the optimizer a measured size instead of an estimate.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return (into or rows.sparkSession).read.schema(rows.schema).parquet(path)


def repartition_small_scan(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a scan across all cores, for rows that cost far more to process than to shuffle.

    The input is shuffled only if it is too small to provide one row group per core. Passing a
    unique key as ``key_cols`` avoids the sort needed for deterministic round-robin partitioning.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) < cores:
        return df
    total_bytes = sum(get_file_size(spark, file) for file in files)
    return (
        df.repartition(cores, *key_cols)
        if total_bytes < cores * _ROW_GROUP_BYTES
        else df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on independent items concurrently, so their Spark jobs can use idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
