"""Group duplicates by finding connected components over edges already sparsified per task."""

import math
import random
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from feedtide.operators.relational import skew_safe_lookup, disable_broadcast
from feedtide.runtime import materialize

# Maximum number of edges a task holds in memory.
EDGES_PER_TASK = 500_000

Edges = tuple[np.ndarray, np.ndarray]


def find_component_roots(src: np.ndarray, dst: np.ndarray) -> Edges:
    """Return each node of the ``src``-``dst`` edges and the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst, parent = (
        endpoints[: len(src)],
        endpoints[len(src) :],
        np.arange(len(nodes)),
    )
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return nodes, nodes[parent]


def sparsify_edges(edge_batches: Iterable[Edges]) -> Iterator[Edges]:
    """Reduce the edge count while preserving connectivity, e.g. by turning a clique into a star."""
    buffer, num_edges = [], 0
    for batch in edge_batches:
        buffer.append(batch)
        num_edges += len(batch[0])
        if num_edges > EDGES_PER_TASK:
            buffer = [find_component_roots(*map(np.concatenate, zip(*buffer)))]
            num_edges = len(buffer[0][0])
            if num_edges > EDGES_PER_TASK // 2:
                yield buffer.pop()
                num_edges = 0
    if num_edges:
        yield find_component_roots(*map(np.concatenate, zip(*buffer)))


def with_component_id(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` reachable from each ``node`` via ``edges``.

    ``edges`` has two long columns of node IDs. Each step contracts the graph: a node merges into
    the lowest node, under a random ordering, that any task finds it connected to. This takes at
    worst a logarithmic number of steps (Bögeholz et al., "In-database connected component
    analysis", 2020). Every join spreads very large components across many tasks to avoid skew.
    """
    labelled = nodes.withColumn("component", col("node"))
    for merge_map in _contract_graph(edges, links_per_task):
        merged = skew_safe_lookup(
            labelled, merge_map.toDF("component", "into"), "component", "node"
        )
        merged = merged.withColumn("component", coalesce("into", "component")).drop(
            "into"
        )
        labelled = materialize(merged, "components")
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_safe_lookup(labelled, component_ids, "component", "node").drop(
        "component"
    )


def _contract_graph(edges: DataFrame, links_per_task: int) -> Iterator[DataFrame]:
    """For each contraction step, yield a mapping from every connected node to its merge target."""
    for step in count():
        edges = materialize(edges.toDF("a", "b").filter(col("a") != col("b")), "links")
        num_tasks = math.ceil(edges.count() / links_per_task)
        if not num_tasks:
            return
        bucketed_edges = edges.withColumn(
            "share", pmod(xxhash64("a", "b"), lit(num_tasks))
        )
        local_roots = bucketed_edges.groupBy("share").applyInArrow(
            lambda bucket: _find_local_roots(step, bucket),
            "node long, root long, priority long",
        )
        local_roots = materialize(local_roots, "offers")
        if num_tasks == 1:
            # A single task saw every edge, so its local roots are final.
            yield local_roots.drop("priority")
            return
        merge_map = materialize(
            local_roots.groupBy("node").agg(min_by("root", "priority")), "merges"
        )
        yield merge_map
        # Each node has at most one row per task, but the join on root can be arbitrarily skewed.
        roots_with_targets = local_roots.join(
            disable_broadcast(merge_map.toDF("node", "into")), "node"
        )
        root_edges = roots_with_targets.select("root", "into").distinct()
        root_edges = skew_safe_lookup(
            root_edges, merge_map.toDF("root", "other"), "root", "into"
        )
        edges = root_edges.select(
            least("into", "other"), greatest("into", "other")
        ).distinct()


def _find_local_roots(step: int, edges: pa.Table) -> pa.Table:
    # Multiplying by an odd number permutes the 64-bit integers.
    factor = random.Random(step).getrandbits(64) | 1
    multiplier, inverse = np.array([factor, pow(factor, -1, 2**64)], np.uint64).view(
        np.int64
    )
    nodes, roots = find_component_roots(
        edges["a"].to_numpy() * multiplier, edges["b"].to_numpy() * multiplier
    )
    return pa.table(
        {"node": nodes * inverse, "root": roots * inverse, "priority": roots}
    )
