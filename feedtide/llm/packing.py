"""Best-fit packing of pieces into training sequences, without splitting them further.

Only the length histogram is collected to the driver. `feedtide.llm.cutting_stock` turns it into a
sequence count per configuration, which defines one slot for every piece. Pieces and slots are both
numbered in order of length, then joined on that number.
"""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from feedtide.llm.cutting_stock import Configuration, plan_bins
from feedtide.operators.relational import add_global_row_number
from feedtide.runtime import materialize

SEQUENCE_LENGTH = 2048

_RUN_COLUMNS = (
    "length",
    "first_slot",
    "slots",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    key: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, based on its ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    ordered by a hash of their ``key``, which mixes the corpus, is independent of partitioning, and
    avoids skew by spreading a common length over many tasks. Duplicate rows get separate slots.

    Existing ``sequence_id`` and ``offset`` columns are replaced, and other columns are preserved.
    A piece whose length is null or not between 1 and ``capacity`` is not packed and gets nulls.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = when(col("length").between(1, capacity), col("length")).cast("long")
    df = pieces.select(length, xxhash64(*key), struct("*")).toDF(
        "length", "order", "piece"
    )
    df = materialize(df, "pieces")
    histogram = dict(df.groupBy("length").count().collect())
    num_invalid = histogram.pop(None, 0)
    runs = _build_slot_runs(plan_bins(histogram, capacity), first_slot=num_invalid + 1)
    runs = pieces.sparkSession.createDataFrame(runs)

    numbered = add_global_row_number(df, ["length", "order"])
    slot = col("position") - col("first_slot")
    join_condition = (
        (numbered["length"] == runs["length"]) & (slot >= 0) & (slot < col("slots"))
    )
    copy_idx = slot % col("copies")
    return numbered.join(broadcast(runs), join_condition, "left").select(
        "piece.*",
        (col("first_sequence") + call_function("div", slot, "copies")).alias(
            "sequence_id"
        ),
        (col("first_offset") + copy_idx * runs["length"]).alias("offset"),
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``length``, ``ids``, and the ``pieces`` needed for an attention mask.

    ``packed`` is the output of `feedtide.llm.tokens.token_pieces` after `pack_pieces`.
    """
    piece = struct("offset", "length", "doc_id", "start", "ids")
    pieces = sort_array(collect_list(piece))
    assigned = packed.filter(col("sequence_id").isNotNull())
    return assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        aggregate(pieces, lit(b""), lambda acc, x: concat(acc, x["ids"])).alias("ids"),
        transform(pieces, lambda x: x.dropFields("ids")).alias("pieces"),
    )


def _build_slot_runs(bins: Counter[Configuration], first_slot: int) -> pa.Table:
    """Build one row per configuration and length, so the row count is bounded by the capacity."""
    placements, first_sequence = [], 0
    for configuration, count in sorted(bins.items()):
        offset = 0
        for length, copies in configuration:
            placements.append((length, count * copies, copies, first_sequence, offset))
            offset += length * copies
        first_sequence += count

    runs = []
    for length, num_slots, *placement in sorted(placements):
        runs.append(
            dict(zip(_RUN_COLUMNS, (length, first_slot, num_slots, *placement)))
        )
        first_slot += num_slots
    return pa.Table.from_pylist(
        runs, pa.schema(dict.fromkeys(_RUN_COLUMNS, pa.int64()))
    )
