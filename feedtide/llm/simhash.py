"""Near-duplicate detection with SimHash, using anchor points to generate candidate pairs.

The anchors are the codewords of a covering code (Afrati et al., "Anchor-points algorithms for
Hamming and edit distances using MapReduce", 2014). Each fingerprint is a resident of its nearest
(home) anchor and is replicated to the anchors within the covering radius plus the threshold, so by
the triangle inequality it is compared with every fingerprint within the threshold.

A code over all 64 bits would need thousands of replicas. The code is therefore applied to each half
of the fingerprint, with the threshold split between them: fingerprints at most 4 bits apart differ
in at most 2 bits of the low half or at most 1 bit of the high half. No matching pair is missed.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    encode,
    explode,
    from_json,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    xxhash64,
)

from feedtide.llm.batches import make_row_udf
from feedtide.llm.components import Edges, sparsify_edges, with_component_id
from feedtide.operators.relational import skew_safe_lookup, disable_broadcast
from feedtide.runtime import cached, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Skewed anchors are split into tiles with about this many fingerprints per side.
TILE_SIDE = 1024

# The Hamming code of length 31: a perfect covering code with 2^26 codewords.
_CHECK_BITS = 5
_CODE_BITS = 2**_CHECK_BITS - 1
_COVERING_RADIUS = 1

_SHINGLES_PER_CHUNK = 2**16 - 1


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long: the bitwise majority of the shingles' XXH64 hashes.

    A-Z are lower-cased and words are split on ASCII whitespace. Repeated shingles count each time,
    and tied bits are 0. A text with too few words is one shingle; a null or blank text hashes to 0.
    """
    return make_row_udf(partial(_compute_fingerprint, shingle_words), "long")(
        encode(text, "UTF-8")
    )


def _compute_fingerprint(shingle_words: int, text: bytes | None) -> int:
    words = (text or b"").lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``documents``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the
    smallest id in the connected component. Null and blank texts are duplicates of each other.
    Duplicate rows are preserved, null ids never label a component, and other columns are ignored.
    """
    fingerprints = documents.select(id_column, simhash(text_column, shingle_words))
    return group_fingerprints(fingerprints.toDF("doc_id", "fingerprint"), max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate by keeping the full row with the smallest id in each `near_duplicates` component.

    Ids identify documents, so rows that share an id are deduplicated too. Rows with a null id
    cannot be distinguished from each other and are all kept.
    """
    components = near_duplicates(
        documents, shingle_words, max_distance, id_column, text_column
    )
    canonical_ids = components.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    canonical_docs = documents.join(
        disable_broadcast(canonical_ids.toDF(id_column)), id_column, "left_semi"
    )
    null_id_docs = documents.filter(col(id_column).isNull())
    return null_id_docs.unionByName(canonical_docs.dropDuplicates([id_column]))


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Add ``component_id`` to rows of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated first, so exact duplicates add no comparisons.
    """
    nodes = fingerprints.select("doc_id", col("fingerprint").alias("node"))
    nodes = materialize(nodes, "fingerprints")
    with (
        cached(_assign_anchors(nodes.select("node"), max_distance)) as members,
        cached(_find_skewed_anchors(members, tile_side)) as skewed_anchors,
    ):
        tiles = _build_tiles(members, skewed_anchors)
        edges = tiles.mapInArrow(partial(_link_tiles, max_distance), "a long, b long")
        distinct_nodes = nodes.groupBy("node").agg(F.min("doc_id").alias("first_id"))
        components = with_component_id(distinct_nodes, edges)
    joined = skew_safe_lookup(nodes, components, "node", "doc_id")
    return joined.select("doc_id", col("node").alias("fingerprint"), "component_id")


def _assign_anchors(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each distinct ``node`` per candidate ``anchor``; ``resides`` flags the nearest."""
    half, syndrome, point, home = map(col, ("half", "syndrome", "point", "home"))
    masks = _flip_masks(
        *[_COVERING_RADIUS + (max_distance - part) // 2 for part in (0, 1)]
    )
    # Replication costs far more than the input size suggests, so prevent partition coalescing.
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = _project_halves(
        nodes.distinct().repartition(num_partitions, xxhash64("node"))
    )
    replicas = points.withColumn("flip", explode(masks[half][syndrome]))
    # A pair only needs to be compared at the higher of its two home anchors.
    replicas = replicas.withColumn("anchor", point.bitwiseXOR(col("flip"))).filter(
        "anchor >= home"
    )
    members = replicas.select(
        "anchor", "node", (col("anchor") == home).alias("resides")
    )
    home_anchors = (
        _project_halves(nodes)
        .select(home.alias("anchor"))
        .distinct()
        .hint("shuffle_hash")
    )
    return members.join(home_anchors, "anchor", "left_semi")


def _project_halves(nodes: DataFrame) -> DataFrame:
    """Return the ``point``, ``syndrome`` and ``home`` anchor of each fingerprint ``half``."""
    halves = [
        shiftrightunsigned("node", 32 * half).bitwiseAND(2**_CODE_BITS - 1)
        + (half << _CODE_BITS)
        for half in (0, 1)
    ]
    point, parity_bits = col("point"), []
    for check_bit in range(_CHECK_BITS):
        parity_mask = sum(
            1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check_bit & 1
        )
        parity_bits.append(
            shiftleft(bit_count(point.bitwiseAND(parity_mask)) % 2, check_bit)
        )
    return (
        nodes.select("node", posexplode(array(*halves)).alias("half", "point"))
        .withColumn("syndrome", reduce(add, parity_bits))
        .withColumn(
            "home",
            point.bitwiseXOR(_flip_masks(_COVERING_RADIUS)[0][col("syndrome")][0]),
        )
    )


def _flip_masks(*radii: int) -> Column:
    """Return the XOR masks that reach a codeword within each radius, by radius and syndrome."""
    tables = [[[] for _ in range(2**_CHECK_BITS)] for _ in radii]
    for radius, masks in zip(radii, tables):
        for weight in range(radius + 1):
            for positions in combinations(range(1, _CODE_BITS + 1), weight):
                masks[reduce(xor, positions, 0)].append(
                    sum(1 << (pos - 1) for pos in positions)
                )
    return from_json(lit(json.dumps(tables)), "array<array<array<long>>>")


def _find_skewed_anchors(members: DataFrame, tile_side: int) -> DataFrame:
    """Return anchors that need multiple tiles, with their grid size in ``rows`` and ``columns``."""
    grids = members.groupBy("anchor").agg(
        ceil(count_if("resides") / tile_side).alias("rows"),
        ceil(count("*") / tile_side).alias("columns"),
    )
    return grids.filter(col("columns") > 1)


def _build_tiles(members: DataFrame, skewed_anchors: DataFrame) -> DataFrame:
    """Collect ``residents`` and ``members`` to compare, in several tiles for a skewed anchor."""
    with_grid = members.join(skewed_anchors, "anchor", "left").fillna(
        1, ["rows", "columns"]
    )

    def hash_bucket(count_column: str) -> Column:
        return pmod(xxhash64("node"), col(count_column))

    def explode_buckets(count_column: str) -> Column:
        return explode(sequence(lit(0), col(count_column) - 1))

    resident_cells = with_grid.filter("resides").select(
        "anchor", hash_bucket("rows"), explode_buckets("columns"), "node", lit(None)
    )
    member_cells = with_grid.select(
        "anchor", explode_buckets("rows"), hash_bucket("columns"), lit(None), "node"
    )
    cells = resident_cells.union(member_cells).toDF(
        "anchor", "row", "column", "resident", "member"
    )
    tiles = cells.groupBy("anchor", "row", "column").agg(
        collect_list("resident").alias("residents"),
        collect_list("member").alias("members"),
    )
    has_multiple_nodes = size(array_union("residents", "members")) > 1
    return tiles.filter(has_multiple_nodes).select("residents", "members")


def _link_tiles(
    max_distance: int, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def find_matching_pairs() -> Iterator[Edges]:
        for batch in tiles:
            for tile in zip(batch["residents"], batch["members"]):
                residents, members = (side.values.to_numpy() for side in tile)
                distances = np.bitwise_count(
                    (residents[:, None] ^ members).view(np.uint64)
                )
                rows, columns = np.nonzero(
                    (distances > 0) & (distances <= max_distance)
                )
                if len(rows):
                    yield residents[rows], members[columns]

    for a, b in sparsify_edges(find_matching_pairs()):
        yield pa.record_batch({"a": a, "b": b})
