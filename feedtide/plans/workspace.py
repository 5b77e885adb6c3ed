"""Shared helpers for plans: the default run date and scratch stores."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from feedtide.operators.relational import union_all
from feedtide.runtime import run_in_parallel, scratch_path
from feedtide.session import clone_session
from feedtide.sources.dataset import Dataset
from feedtide.sources.store import Store
from feedtide.sources.table import TableSpec

# Plans never read the system clock, which keeps their results reproducible. The CLI overrides this
# default with the current date.
TODAY = date(2024, 3, 31)

# Keep input splits small: each copy task sorts its rows, which take many times their Parquet size.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "8m"}


def create_scratch_store(
    dataset: Dataset, *specs: TableSpec, test: bool = False
) -> Store:
    """Create a store in scratch space, seeded with copies of the given dataset tables."""
    store = Store(dataset.spark, scratch_path(dataset.spark, "store"), test)

    def copy_table(spec: TableSpec) -> None:
        session = clone_session(dataset.spark, _SMALL_SPLIT_SETTINGS)
        store.table(spec).append(
            Dataset(session, dataset.folder).table(spec), rebalance=False
        )

    run_in_parallel(dataset.spark, copy_table, specs)
    return store


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending a ``label_col`` column that holds each DataFrame's key."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
