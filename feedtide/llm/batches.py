"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ROWS_PER_CHUNK = 64


def make_row_udf(function: Callable, result: str) -> Callable[..., Column]:
    """``function`` as a column function. Only a few rows of a batch are Python objects at once."""
    arrow_type = to_arrow_type(DataType.fromDDL(result))

    def run(*columns: pa.Array) -> pa.Array:
        parts = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), _ROWS_PER_CHUNK):
            values = [
                column.slice(start, _ROWS_PER_CHUNK).to_pylist() for column in columns
            ]
            parts.append(pa.array(list(map(function, *values)), arrow_type))
        return pa.concat_arrays(parts)

    return arrow_udf(run, result)


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes in ``column``. No row is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        _, starts, rows = np.unique(
            sizes_to_offsets(sizes)[:-1] // size, return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, rows)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive items of these sizes start, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of every ``range(start, start + size)``, one range after another."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries, and each one's offset in them. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive ``offsets``, as binaries."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
