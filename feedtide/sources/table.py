"""Date-partitioned Parquet tables with atomic writes.

A plain Parquet append exposes files one at a time, and a partition overwrite deletes before it
writes. Neither is safe when a single stored row permanently marks an hour as loaded. Instead, each
write goes to its own load folder and becomes visible once it is committed to a manifest::

    post_snapshots/load=rows-3f9c.../snapshotted_on=2024-03-08/part-....parquet
    post_snapshots/_manifests/00000007.json

Files are never modified or deleted, so a job can read the partitions it is overwriting, and
readers always see a consistent snapshot.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from operator import methodcaller
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedtide.operators.relational import range_partition_scan, create_empty_df
from feedtide.schemas import TEXT, build_schema
from feedtide.sources.files import Folder
from feedtide.sources.manifest import Manifest

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, partition column, optional key, and sort order within files.

    If ``partition_prefix`` is set, a database copy has daily partitions named with that prefix.
    ``fold`` deduplicates the rows of a set of partitions: by default it drops exact duplicates,
    and in a table of revisions it drops superseded ones. ``fold_by`` lists columns that are always
    equal among duplicates, so a large partition can safely be split by them.
    """

    name: str
    schema: StructType
    day: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    partition_prefix: str = ""
    fold: Callable[[DataFrame], DataFrame] = methodcaller("distinct")
    fold_by: tuple[str, ...] = ()


class Batch(NamedTuple):
    """The idempotency key of a write. A table commits each batch at most once."""

    writer: str
    number: int


class Table:
    """A snapshot of a table as of when it was opened, plus writes made through this instance."""

    def __init__(self, folder: Folder, spec: TableSpec):
        self.folder, self.spec = folder, spec
        self._layout = f"{spec.schema.simpleString()} by {spec.day}"
        self._manifest = Manifest.latest(folder)
        if self.version and self._manifest.layout != self._layout:
            raise ValueError(
                f"{folder.path} holds {self._manifest.layout}, not {self._layout}"
            )

    @property
    def version(self) -> int:
        """The table version, incremented on every change; 0 if the table does not exist."""
        return self._manifest.version

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        self._commit(self._manifest.loads, self._manifest.batches)
        return self

    def days(self, after: date | None = None) -> list[date]:
        """Return the sorted dates of non-empty partitions without reading any data files."""
        return [
            day
            for day in self._days_of(self._manifest.loads)
            if after is None or day > after
        ]

    def days_not_tagged(self, tag: str) -> list[date]:
        """Return the partition dates that contain rows from any load not tagged with ``tag``."""
        return self._days_of(
            load for load in self._manifest.loads if not load.startswith(tag)
        )

    def writers(self) -> set[str]:
        """Return the writers that have committed a batch to this table."""
        return set(self._manifest.batches)

    def has_taken(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self._manifest.batches.get(
            batch.writer, -1
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all partitions, or only ``days``. Other partitions are pruned before listing."""
        selected_days = {
            day.isoformat() for day in (self.days() if days is None else days)
        }
        return self.scan(
            {
                load: selected_days & set(load_days)
                for load, load_days in self._manifest.loads.items()
            }
        )

    def read_after(self, day: date) -> DataFrame:
        return self.read(self.days(after=day))

    def folded(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read rows deduplicated as in compaction; ``fold_by`` also partitions them for writing."""
        spec, rows = self.spec, self.read(days)
        return spec.fold(
            range_partition_scan(rows, spec.day, *spec.fold_by)
            if spec.fold_by
            else rows
        )

    def append(
        self, rows: DataFrame, batch: Batch | None = None, rebalance: bool = True
    ) -> "Load":
        """Append ``rows``, matching columns by name. See `replace` for ``rebalance``."""
        return self.replace([], rows, batch, rebalance=rebalance)

    def replace(
        self,
        days: Iterable[date],
        rows: DataFrame,
        batch: Batch | None = None,
        tag: str = "rows",
        rebalance: bool = True,
        extra_cols: Sequence[str] = (),
    ) -> "Load":
        """Atomically drop the partitions for ``days`` and add ``rows``, which may have any date.

        Without ``rebalance`` there is no shuffle, and each task writes one file per date it holds.
        ``extra_cols`` lists additional string columns to store, visible only via the returned load.
        """
        if self.has_taken(batch):
            return Load(self)
        load_name = f"{tag}-{uuid4().hex}"
        written_days = self._write(load_name, rows, rebalance, extra_cols)
        dropped_days = {day.isoformat() for day in days}
        retained_loads = {
            load: sorted(set(load_days) - dropped_days)
            for load, load_days in self._manifest.loads.items()
        }
        self._commit(
            loads={
                load: load_days
                for load, load_days in (
                    retained_loads | {load_name: written_days}
                ).items()
                if load_days
            },
            batches=self._manifest.batches | dict([batch] if batch else []),
        )
        _log.info(
            "%s: wrote %d days, dropped %d",
            self.folder.path,
            len(written_days),
            len(dropped_days),
        )
        return Load(self, load_name, written_days, extra_cols)

    def scan(
        self, loads: Mapping[str, Iterable[str]], extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Read the given date partitions of each load."""
        spark = self.folder.spark
        schema = self._schema_with(extra_cols)
        paths = [
            self.folder.child(f"load={load}/{self.spec.day}={day}").path
            for load, days in loads.items()
            for day in sorted(days)
        ]
        if not paths:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(build_schema(schema, load=TEXT))
        return (
            reader.option("basePath", self.folder.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _schema_with(self, extra_cols: Sequence[str]) -> StructType:
        return build_schema(self.spec.schema, **dict.fromkeys(extra_cols, TEXT))

    def _write(
        self,
        load_name: str,
        rows: DataFrame,
        rebalance: bool,
        extra_cols: Sequence[str],
    ) -> list[str]:
        """Write the data files of a load and return its partition dates."""
        spec = self.spec
        folder = self.folder.child(f"load={load_name}")
        schema = self._schema_with(extra_cols)
        typed_rows = rows.select(*schema.names).to(schema)
        if rebalance:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            typed_rows = typed_rows.hint("rebalance", spec.day)
        sorted_rows = typed_rows.sortWithinPartitions(spec.day, *spec.order)
        sorted_rows.write.partitionBy(spec.day).parquet(folder.path)
        try:
            return [date.fromisoformat(day).isoformat() for day in folder.partitions()]
        except ValueError as error:
            raise ValueError(
                f"every row of {spec.name} needs a valid {spec.day}"
            ) from error

    def _days_of(self, loads: Iterable[str]) -> list[date]:
        active_days = {day for load in loads for day in self._manifest.loads[load]}
        return sorted(map(date.fromisoformat, active_days))

    def _commit(self, loads: dict[str, list[str]], batches: dict[str, int]) -> None:
        if not self.version or (loads, batches) != (
            self._manifest.loads,
            self._manifest.batches,
        ):
            manifest = Manifest(self.version + 1, self._layout, loads, batches)
            manifest.publish(self.folder)
            self._manifest = manifest


@dataclass(frozen=True)
class Load:
    """The data added to a table by a single write. Empty by default."""

    table: Table
    name: str = ""
    days: Sequence[str] = ()
    notes: Sequence[str] = ()

    def read(self) -> DataFrame:
        return self.table.scan({self.name: self.days}, self.notes)
