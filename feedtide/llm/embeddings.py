"""Near-duplicate detection by cosine similarity, screened in int8 and verified in double precision.

A unit vector u is quantised as ``scale * codes`` with a residual of known norm e(u). By the
Cauchy-Schwarz inequality, the cosine of u and v exceeds the dot product of their quantised forms by
at most e(u) + e(v) + e(u) e(v). Tiles of codes are multiplied pairwise, and only vectors that this
bound cannot rule out are fetched in full precision. The result is exact.

Every pair of tiles is a fixed-size task, so the work is quadratic in the number of distinct vectors
while memory use stays constant.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from feedtide.llm.components import Edges, sparsify_edges, with_component_id
from feedtide.operators.relational import (
    skew_safe_lookup,
    disable_broadcast,
    row_digest,
)
from feedtide.runtime import materialize

MIN_COSINE = 0.95
TILE_VECTORS = 8192

_MAX_CODE = 127

# Allows for float32 rounding error when evaluating the bound.
_ROUNDING_TOLERANCE = 1e-5

_STRIP_ROWS = 128
_VALUES_PER_CHUNK = 2**19

_TILE_SCHEMA = (
    "width int, tile long, nodes binary, codes binary, scales binary, errors binary"
)
_TILE_PAIR_KEY = ["width", "low", "high"]


class QuantisedVectors(NamedTuple):
    """Unit vectors stored as int8 ``codes`` times ``scales``, with residual norms in ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1) / _MAX_CODE
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return QuantisedVectors(
        codes, scales, np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    )


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of all pairs that may reach ``min_cosine``. Same-tile pairs appear once."""
    # Float matrix multiplication is fastest, and this dtype represents the integer sums exactly.
    dtype = np.float32 if left.codes.shape[1] * _MAX_CODE**2 < 2**24 else np.float64
    codes = right.codes.astype(dtype)
    scales = right.scales.astype(dtype)
    threshold = min_cosine - _ROUNDING_TOLERANCE + 1
    row_thresholds = (
        (threshold - (1 + left.errors) * (1 + right.errors.max())) / left.scales
    ).astype(dtype)
    for start in range(0, len(left.codes), _STRIP_ROWS):
        strip = slice(start, start + _STRIP_ROWS)
        col_offset = start if left is right else 0
        products = left.codes[strip].astype(dtype) @ codes[col_offset:].T
        products *= scales[col_offset:]
        flat_indices = np.flatnonzero(products >= row_thresholds[strip, None])
        rows = start + flat_indices // products.shape[1]
        columns = col_offset + flat_indices % products.shape[1]
        error_terms = (1 + left.errors[rows]) * (1 + right.errors[columns])
        is_candidate = (
            products.ravel()[flat_indices] * left.scales[rows] + error_terms
            >= threshold
        )
        if left is right:
            is_candidate &= rows < columns
        yield rows[is_candidate], columns[is_candidate]


def find_near_duplicates(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two rows are linked if their cosine similarity is at least ``min_cosine``. Identical vectors,
    including duplicate rows, are always linked. ``component_id`` is the smallest ID in the
    connected component, and the row with that ID is marked ``kept``.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked, nor
    are vectors of different dimensions. Null IDs are ignored when choosing a ``component_id``.
    Other columns are ignored.
    """
    rows = vectors.select(id_column, vector_column).toDF("vec_id", "vector")
    # Use a digest as the join key for the results, so that join doesn't shuffle the vectors.
    rows = rows.withColumn(
        "digest", struct(*row_digest(["vector"]), _has_nulls(col("vector")))
    )
    distinct_vectors = rows.filter(_is_finite_nonzero(col("vector"))).groupBy(
        "digest", "vector"
    )
    distinct_vectors = distinct_vectors.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    distinct_vectors = materialize(
        distinct_vectors.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    matches = materialize(
        _compare_vectors(distinct_vectors, min_cosine, tile_vectors), "neighbours"
    )
    neighbour_counts = matches.groupBy("node").agg(
        F.sum("neighbours").alias("neighbours")
    )
    components = with_component_id(
        distinct_vectors.select("node", "first_id"), matches.select("node", "root")
    )
    digest_lookup = distinct_vectors.join(disable_broadcast(components), "node")
    digest_lookup = digest_lookup.join(
        disable_broadcast(neighbour_counts), "node", "left"
    )
    n_links = coalesce("neighbours", lit(0)) + col("copies") - 1
    digest_lookup = digest_lookup.select(
        "digest", n_links.alias("n_links"), "component_id"
    )

    result = skew_safe_lookup(
        rows.drop("vector"), digest_lookup, "digest", "vec_id"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _has_nulls(vector: Column) -> Column:
    """Check whether a vector has null elements, which Spark's hash functions skip."""
    return exists(vector, isnull).alias("gaps")


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _compare_vectors(
    distinct_vectors: DataFrame, min_cosine: float, tile_vectors: int
) -> DataFrame:
    """Compare all tile pairs, returning ``node``-``root`` edges and partial ``neighbours`` counts."""
    num_tiles = max(1, math.ceil(distinct_vectors.count() / tile_vectors))
    tiled = distinct_vectors.withColumn("tile", pmod(xxhash64("node"), lit(num_tiles)))
    tiles = tiled.select(size("vector").alias("width"), "tile", "node", "vector")
    tiles = tiles.groupBy("width", "tile").applyInArrow(_pack_tile, _TILE_SCHEMA)

    replicated_tiles = tiles.withColumn(
        "partner", explode(sequence(lit(0), lit(num_tiles - 1)))
    )
    pair_columns = {
        "low": least("tile", "partner"),
        "high": greatest("tile", "partner"),
    }
    # Tile pairs are compute-heavy for their size, so their partitions must not be coalesced.
    num_partitions = int(
        distinct_vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tile_pairs = (
        replicated_tiles.withColumns(pair_columns)
        .repartition(num_partitions, *_TILE_PAIR_KEY)
        .groupBy(*_TILE_PAIR_KEY)
    )
    candidates = tile_pairs.applyInArrow(
        lambda tile_pair: _screen_candidates(min_cosine, tile_pair),
        "width int, low long, high long, node long",
    )
    candidate_vectors = candidates.join(
        disable_broadcast(tiled.drop("first_id")), "node"
    )
    return candidate_vectors.groupBy(*_TILE_PAIR_KEY).applyInArrow(
        lambda rows: _verify_candidates(min_cosine, rows),
        "node long, root long, neighbours long",
    )


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the vectors as doubles, each scaled by a power of two so squaring cannot overflow."""
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(rows.num_rows, -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _pack_tile(rows: pa.Table) -> pa.Table:
    arrays = {
        "nodes": rows["node"].to_numpy(),
        **quantise(_to_scaled_matrix(rows))._asdict(),
    }
    packed = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table({"width": rows["width"][:1], "tile": rows["tile"][:1], **packed})


def _screen_candidates(min_cosine: float, tile_pair: pa.Table) -> pa.Table:
    """Return the nodes that may have a near-duplicate within one tile or across two tiles."""
    nodes, tiles = [], []
    for tile in tile_pair.to_pylist():
        nodes.append(np.frombuffer(tile["nodes"], np.int64))
        codes = np.frombuffer(tile["codes"], np.int8).reshape(-1, tile["width"])
        tiles.append(
            QuantisedVectors(
                codes, np.frombuffer(tile["scales"]), np.frombuffer(tile["errors"])
            )
        )
    candidate_masks = [np.zeros(len(tile_nodes), bool) for tile_nodes in nodes]
    for rows, columns in find_candidate_pairs(tiles[0], tiles[-1], min_cosine):
        candidate_masks[0][rows] = candidate_masks[-1][columns] = True
    candidates = np.concatenate(nodes)[np.concatenate(candidate_masks)]
    keys = tile_pair.select(_TILE_PAIR_KEY).take(np.zeros(len(candidates), np.int64))
    return keys.append_column("node", pa.array(candidates))


def _verify_candidates(min_cosine: float, candidates: pa.Table) -> pa.Table:
    """Verify the candidate pairs of one or two tiles, returning edges and neighbour counts."""
    nodes, copies, tile_ids = (
        candidates[name].to_numpy() for name in ("node", "copies", "tile")
    )
    vectors = _to_scaled_matrix(candidates)
    norms = np.linalg.norm(vectors, axis=1)
    indices_by_tile = [
        np.flatnonzero(tile_ids == tile_id) for tile_id in np.unique(tile_ids)
    ]
    tiles = [quantise(vectors[indices]) for indices in indices_by_tile]
    neighbour_counts = np.zeros(len(nodes), np.int64)
    chunk_size = max(1, _VALUES_PER_CHUNK // vectors.shape[1])

    def iter_edges() -> Iterator[Edges]:
        for rows, columns in find_candidate_pairs(tiles[0], tiles[-1], min_cosine):
            for start in range(0, len(rows), chunk_size):
                chunk = slice(start, start + chunk_size)
                src = indices_by_tile[0][rows[chunk]]
                dst = indices_by_tile[-1][columns[chunk]]
                cosines = np.einsum("ij,ij->i", vectors[src], vectors[dst]) / (
                    norms[src] * norms[dst]
                )
                src = src[cosines >= min_cosine]
                dst = dst[cosines >= min_cosine]
                np.add.at(neighbour_counts, src, copies[dst])
                np.add.at(neighbour_counts, dst, copies[src])
                yield nodes[src], nodes[dst]

    batches = [
        (node, root, np.zeros_like(node)) for node, root in sparsify_edges(iter_edges())
    ]
    batches.append((nodes, nodes, neighbour_counts))
    return pa.table(
        list(map(np.concatenate, zip(*batches))), ["node", "root", "neighbours"]
    )
