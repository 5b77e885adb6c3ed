"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from feedtide.plans.sql import statement
from tests.support.awkward import SCHEMAS


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return rows as tuples, sorted by a null-safe key that tolerates floating-point error."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return sorted(map(tuple, rows), key=_sort_key)


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-11)
    return value == other


def assert_same_rows(actual, expected) -> None:
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for row, expected_row in zip(actual, expected):
        if len(row) != len(expected_row) or not all(
            map(_values_match, row, expected_row)
        ):
            raise AssertionError(
                f"got {row}, expected {expected_row} ({len(actual)}/{len(expected)} rows)"
            )
    assert actual[len(expected) :] == expected[len(actual) :]


def read_table_rows(dataset_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{dataset_dir}/{table_name}.parquet").to_pylist()


def run_named_query(dataset_dir: str, query_name: str) -> pa.Table:
    """Run one of the library's SQL queries against a dataset in DuckDB."""
    return run_sql(dataset_dir, statement(query_name))


def run_sql(dataset_dir: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{dataset_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.sql(sql).to_arrow_table()
