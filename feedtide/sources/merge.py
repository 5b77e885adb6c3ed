"""Merge and upsert strategies that rewrite as few date partitions as possible."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, when, xxhash64

from feedtide.operators.relational import (
    BROADCAST_KEYS,
    collect_distinct_days,
    join_null_safe,
    disable_broadcast,
)
from feedtide.runtime import cached
from feedtide.sources.table import Batch, Table, TableSpec

# Resolves a key conflict: takes the stored and incoming rows as structs, returns the row to keep.
Resolver = Callable[[Column, Column], Column]


def quarantine(table: Table, rows: DataFrame) -> None:
    """Append only the rows not already in ``table``, so that reruns are idempotent."""
    if days := _find_overlapping_days(table, rows):
        rows = join_null_safe(
            rows, table.read(days).distinct(), rows.columns, "left_anti"
        )
    table.append(rows)


def merge_into_partitions(
    table: Table,
    rows: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch: Batch | None = None,
) -> None:
    """Overwrite each affected partition with ``merge_fn`` applied to its stored and new rows."""
    days = _find_overlapping_days(table, rows)
    table.replace(days, merge_fn(table.read(days).unionByName(rows)), batch)


def _find_overlapping_days(table: Table, rows: DataFrame) -> set[date]:
    stored_days = set(table.days())
    return (
        stored_days.intersection(collect_distinct_days(rows, table.spec.day))
        if stored_days
        else stored_days
    )


def upsert(
    table: Table,
    rows: DataFrame,
    resolve: Resolver,
    batch: Batch | None = None,
    days: Iterable[date] | None = None,
) -> None:
    """Upsert ``rows`` (at most one per key) into ``table``. See `planned_changes` for ``days``."""
    if not table.days():
        table.append(rows, batch)
    elif not table.has_taken(batch):
        with planned_changes(table, rows, resolve, days) as changes:
            apply_changes(table, changes, batch)


@contextmanager
def planned_changes(
    table: Table, rows: DataFrame, resolve: Resolver, days: Iterable[date] | None = None
) -> Iterator[DataFrame]:
    """Yield the inserts and updates for a merge. ``replaces_day`` is null for inserts.

    Pass ``days`` to prune partitions when the caller knows which ones can contain the keys.
    Otherwise the whole table is scanned, although a full shuffle is avoided if there are few
    enough incoming keys to broadcast.
    """
    stored_rows = table.read(days)
    with ExitStack() as stack:
        if days is None and table.days():
            rows = stack.enter_context(cached(rows))
            if rows.count() <= BROADCAST_KEYS:
                key_hash = xxhash64(*table.spec.key)
                key_hashes = broadcast(rows.select(key_hash.alias("wanted")))
                stored_rows = stored_rows.join(
                    key_hashes, key_hash == col("wanted"), "left_semi"
                )
        yield stack.enter_context(
            cached(_compute_changes(table.spec, stored_rows, rows, resolve))
        )


def _compute_changes(
    spec: TableSpec, target: DataFrame, source: DataFrame, resolve: Resolver
) -> DataFrame:
    row_struct = struct(*spec.schema.names)
    stored = col("stored")
    incoming = col("incoming")
    stored_rows = disable_broadcast(
        target.select(*spec.key, row_struct.alias("stored"))
    )
    return (
        source.select(*spec.key, row_struct.alias("incoming"))
        .join(stored_rows, list(spec.key), "left")
        .withColumn(
            "kept", when(stored.isNull(), incoming).otherwise(resolve(stored, incoming))
        )
        .filter(~col("kept").eqNullSafe(stored))
        .select("kept.*", stored[spec.day].alias("replaces_day"))
    )


def apply_changes(table: Table, changes: DataFrame, batch: Batch | None = None) -> None:
    """Write the output of `planned_changes`. Insert-only partitions are not rewritten."""
    key_cols = list(table.spec.key)
    days = collect_distinct_days(changes, "replaces_day")
    updated_keys = changes.filter(col("replaces_day").isNotNull()).select(*key_cols)
    unchanged_rows = table.read(days).join(updated_keys, key_cols, "left_anti")
    table.replace(days, unchanged_rows.unionByName(changes.drop("replaces_day")), batch)
