import math
import re
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, count_if, spark_partition_id, when, xxhash64

from feedtide.llm import components, embeddings, simhash
from feedtide.session import clone_session
from tests.llm import texts
from tests.support.compare import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return signed(
        sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_groups(rows, max_distance=4):
    ids, hashes = zip(*rows)
    component_ids = texts.find_component_min_ids(
        ids, lambda a, b: ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= max_distance
    )
    return list(zip(ids, hashes, component_ids))


def flip_random_bits(rng, bits, count):
    return bits ^ sum(1 << position for position in rng.sample(range(64), count))


def test_simhash_matches_reference_on_edge_cases(odd_documents):
    expected = reference_groups(
        [(doc_id, reference_simhash(text)) for doc_id, text in texts.EDGE_CASE_ROWS]
    )
    assert_same_rows(simhash.near_duplicates(odd_documents), expected)


def test_deduplication_keeps_one_full_row_per_group(odd_documents):
    deduplicated_df = simhash.drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    duplicate_ids = {1, 2, 11}
    expected = {row for row in texts.EDGE_CASE_ROWS if row[0] not in duplicate_ids}
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("max_distance, tile_side", [(4, 16), (3, 1024), (0, 1024)])
def test_fingerprint_groups_match_brute_force(spark, max_distance, tile_side):
    rng = Random(max_distance)
    hashes = [0, 2**63, 2**64 - 1]
    for _ in range(400):
        bits = rng.getrandbits(64)
        hashes += [bits, flip_random_bits(rng, bits, max_distance + rng.randint(0, 1))]
    cluster_centre = rng.getrandbits(64)
    hashes += [
        flip_random_bits(rng, cluster_centre, rng.randint(0, 6)) for _ in range(300)
    ]
    for _ in range(60):
        hashes.append(flip_random_bits(rng, hashes[-1], max_distance))
    rows = list(zip(rng.sample(range(10_000), len(hashes)), map(signed, hashes)))
    fingerprints = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    actual = simhash.group_fingerprints(fingerprints, max_distance, tile_side)
    assert_same_rows(actual, reference_groups(rows, max_distance))


def test_connected_components_merge_across_tasks(spark):
    chain = [(node, node + 1) for node in range(100, 160)]
    star = [(999, node) for node in range(200, 260)]
    edges = spark.createDataFrame([*chain, *star, *star, (7, 7)], "a long, b long")
    nodes = spark.range(1000).select(
        col("id").alias("node"), (-col("id")).alias("first_id")
    )
    actual = components.with_component_id(nodes, edges, links_per_task=40)
    component_ids = dict.fromkeys(range(100, 161), -160) | dict.fromkeys(
        range(200, 260), -999
    )
    assert_same_rows(
        actual, [(node, -node, component_ids.get(node, -node)) for node in range(1000)]
    )


def test_skewed_group_is_distributed_across_partitions(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    fingerprint = when(col("id") % 3 == 0, 0).otherwise(xxhash64("id"))
    skewed_df = clone_session(spark, settings).range(24_000).select("id", fingerprint)
    actual = simhash.group_fingerprints(
        skewed_df.toDF("doc_id", "fingerprint"), max_distance=0
    )
    partition_counts = actual.groupBy(spark_partition_id()).agg(
        count_if(col("component_id") == 0)
    )
    duplicate_counts = [count for _, count in partition_counts.collect()]
    assert sum(duplicate_counts) == 8_000 and max(duplicate_counts) < 2_400


def test_sparsify_edges_reduces_clique_to_star():
    nodes = np.arange(2_000)
    (members, roots), *extra_batches = components.sparsify_edges(
        (np.full(2_000, node), nodes) for node in nodes
    )
    assert members.tolist() == nodes.tolist() and not roots.any() and not extra_batches


def reference_vector_groups(rows):
    ids, vectors = zip(*rows)

    def normalise(vector):
        if (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            return np.array(vector) / math.hypot(*vector)
        return np.empty(0)

    unit_vectors = list(map(normalise, vectors))
    adjacency = [
        [len(u) == len(v) and u @ v >= 0.95 for v in unit_vectors] for u in unit_vectors
    ]
    component_ids = texts.find_component_min_ids(ids, lambda a, b: adjacency[a][b])
    degrees = [int(sum(row) - row[i]) for i, row in enumerate(adjacency)]
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(ids, degrees, component_ids)
    ]


@pytest.mark.parametrize("tile_vectors", [60, 8192])
def test_vector_groups_match_brute_force_near_threshold(spark, tile_vectors):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 24))[rng.integers(12, size=300)]
    vectors = (centres + rng.normal(scale=0.3, size=centres.shape)).tolist()
    base_vector = np.array(vectors[0])
    vectors += [vectors[0]] * 40 + [
        (base_vector * scale).tolist() for scale in (1e-300, 1e300, -1)
    ]
    vectors += [
        None,
        [],
        [1.0, 2.0],
        [2.0, 4.1],
        [1.0, None, 2.0],
        [0.0, -3.0],
        [-0.0, -3.0],
    ]
    vectors += 2 * [
        [special_value] + [0.0] * 23
        for special_value in (0.0, None, math.nan, math.inf)
    ]
    rows = [*enumerate(vectors), (5, vectors[5]), (None, vectors[6])]
    vectors_df = texts.with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    actual = embeddings.find_near_duplicates(vectors_df, tile_vectors=tile_vectors)
    assert_same_rows(actual, reference_vector_groups(rows))


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_error_bound_prunes_dissimilar_pairs_without_false_negatives(width):
    rng = np.random.default_rng(width)
    left, orthogonal = rng.standard_t(2, size=(2, 300, width))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    orthogonal -= left * (left * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    right = 0.95 * left + math.sqrt(1 - 0.95**2) * orthogonal
    pairs = embeddings.find_candidate_pairs(
        embeddings.quantise(left), embeddings.quantise(right), 0.95
    )
    is_candidate = np.zeros((300, 300), bool)
    for rows, columns in pairs:
        is_candidate[rows, columns] = True
    cosines = left @ right.T
    assert (
        is_candidate[cosines >= 0.95 - 1e-12].all()
        and not is_candidate[cosines < 0.8].any()
    )


def test_empty_tables_have_no_groups(spark, no_documents):
    assert simhash.near_duplicates(no_documents).isEmpty()
    assert embeddings.find_near_duplicates(
        spark.createDataFrame([], VECTOR_SCHEMA)
    ).isEmpty()
