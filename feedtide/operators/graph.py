"""Iterative graph algorithms implemented with joins and aggregations.

Each runs to convergence rather than for a fixed number of iterations, and checkpoints its state to
shared scratch space, so only the latest iterations are recomputed if an executor is lost.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from feedtide.operators.relational import skew_safe_lookup
from feedtide.runtime import cached, materialize
from feedtide.session import clone_session

DAMPING = 0.85

# Fraction of its score that the `page_rank` hub distributes per iteration. Retaining the rest
# prevents scores from oscillating between the hub and dangling nodes.
_HUB_OUTFLOW_SHARE = 0.6
_HUB_ID = -1

# The hub has a transition to every node, so salt it over this many IDs, descending from its own.
_HUB_SALT_BUCKETS = 4096

_ITERATIONS_PER_CHECK = 12
_TRANSITIONS_PER_PARTITION = 500_000

# Iterations are identical, so plan them once and reuse the generated code.
_ITERATION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the two integer columns of ``links``.

    Uses randomised contraction (Bögeholz et al., "In-database connected component analysis", 2020):
    every node merges into the lowest-hashed of itself and its neighbours. The graph shrinks by a
    constant factor per iteration, so even a long chain takes a logarithmic number of iterations.
    Each component is labelled with the ID of one of its nodes.
    """
    edges = materialize(_normalize_edges(links), "edges")
    mappings = []
    for iteration in count():
        if edges.isEmpty():
            break
        mappings.append(_find_min_neighbours(edges, iteration))
        for end, other_end in (("a", "b"), ("b", "a")):
            edges = skew_safe_lookup(
                edges, mappings[-1].toDF(end, f"merged_{end}"), end, other_end
            )
        edges = materialize(
            _normalize_edges(edges.select("merged_a", "merged_b")), "edges"
        )

    components = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = relabel_components(mapping, components)
    return components


def relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Remap ``component`` in ``df`` using the node-to-component mapping in ``components``.

    Unmatched labels are unchanged. The first column of ``df`` salts the join, so it should
    distinguish the members of a large component.
    """
    joined = skew_safe_lookup(
        df, components.toDF("component", "_larger"), "component", df.columns[0]
    )
    return joined.withColumn("component", coalesce("_larger", "component")).select(
        *df.columns
    )


def _normalize_edges(links: DataFrame) -> DataFrame:
    endpoints = links.columns
    edges = links.select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
    return edges.filter(col("a") != col("b")).distinct()


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    a_is_lower = xxhash64("a", lit(iteration)) <= xxhash64("b", lit(iteration))
    min_endpoint = when(a_is_lower, col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    min_candidate = min_by("offer", xxhash64("offer", lit(iteration)))
    return candidates.groupBy("node").agg(min_candidate.alias("component"))


def find_roots(parents: DataFrame) -> DataFrame:
    """Add ``root`` and ``depth`` to the ``node`` and ``parent`` rows of a forest.

    Uses pointer doubling: each unresolved node adopts its current ancestor's pointer, so a chain
    of n nodes takes log2(n) iterations.
    """
    initial_state = {"root": col("parent"), "depth": lit(1), "done": lit(False)}
    paths = materialize(
        parents.select("node", "parent").withColumns(initial_state), "paths"
    )
    while not paths.filter(~col("done")).isEmpty():
        ancestors = paths.drop("parent").toDF("root", "next", "further", "ends")
        updates = {
            "root": coalesce("next", "root"),
            "depth": col("depth") + coalesce("further", lit(0)),
            "done": coalesce("ends", lit(True)),
        }
        updated = skew_safe_lookup(
            paths.filter(~col("done")), ancestors, "root", "node"
        ).withColumns(updates)
        paths = materialize(
            paths.filter("done").union(updated.select(*paths.columns)), "paths"
        )
    return paths.drop("done")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``.

    ``edges`` has the columns ``source``, ``target`` and ``weight``.

    Teleportation and the entire score of dangling nodes are routed through a virtual hub that links
    to every node. Excluding the hub, this Markov chain's stationary distribution is proportional to
    PageRank (Langville and Meyer, "Deeper Inside PageRank", 2004), and each iteration is one join
    and one sum, with no global aggregate to wait for. Iteration stops once the L1 residual is below
    ``tolerance``.
    """
    indexed_nodes = materialize(
        nodes.withColumn("id", monotonically_increasing_id()), "nodes"
    )
    num_nodes = indexed_nodes.count()
    if not num_nodes:
        return indexed_nodes.select("node", lit(0.0).alias("score"))
    ranked = indexed_nodes.join(
        _iterate_until_converged(
            _build_transitions(indexed_nodes, edges, num_nodes, damping), tolerance
        ),
        "id",
    )
    total = ranked.agg(F.sum("score")).scalar()
    return ranked.select("node", (col("score") / total).alias("score"))


def _iterate_until_converged(transitions: DataFrame, tolerance: float) -> DataFrame:
    """Run power iteration over ``transitions`` until the scores converge.

    The transitions are partitioned once, so each iteration shuffles only the scores.
    """
    caller_session = transitions.sparkSession
    iteration_session = clone_session(caller_session, _ITERATION_SETTINGS)
    transitions = materialize(transitions, "moves", into=iteration_session)
    iteration_session.conf.set(
        "spark.sql.shuffle.partitions",
        2 + transitions.count() // _TRANSITIONS_PER_PARTITION,
    )
    with cached(transitions.repartition("id")) as transitions:
        uniform_score = (col("share") / _HUB_OUTFLOW_SHARE).alias("score")
        from_hub = transitions.filter((col("id") <= _HUB_ID) & (col("to") != _HUB_ID))
        scores = from_hub.select(col("to").alias("id"), uniform_score)
        residual = math.inf
        while True:
            for _ in range(_ITERATIONS_PER_CHECK):
                scores = (
                    _compute_contributions(scores, transitions)
                    .groupBy("id")
                    .agg(F.sum("score").alias("score"))
                )
            scores = materialize(scores, "scores")
            residual, previous_residual = (
                _compute_residual(scores, transitions),
                residual,
            )
            # The residual decreases monotonically until only rounding error remains.
            if residual < tolerance or residual >= previous_residual:
                return materialize(scores, "scores", into=caller_session)


def _build_transitions(
    indexed_nodes: DataFrame, edges: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Return the transition probability, ``share``, from each ``id`` to each ``to``."""
    hub = lit(_HUB_ID).cast("long")
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("total")
    )
    sources = indexed_nodes.join(out_weights, "node", "left")
    edge_transitions = (
        edges.join(sources.withColumnRenamed("node", "source"), "source")
        .join(indexed_nodes.toDF("target", "to"), "target")
        .select("id", "to", (damping * col("weight") / col("total")).alias("share"))
    )
    to_hub = sources.select(
        "id", hub, when(col("total").isNull(), 1.0).otherwise(1 - damping)
    )
    salted_hub = hub - pmod(xxhash64("id"), lit(_HUB_SALT_BUCKETS))
    from_hub = indexed_nodes.select(
        salted_hub, "id", lit(_HUB_OUTFLOW_SHARE / num_nodes)
    )
    hub_self_loop = indexed_nodes.sparkSession.range(1).select(
        hub, hub, lit(1 - _HUB_OUTFLOW_SHARE)
    )
    return edge_transitions.union(to_hub).union(from_hub).union(hub_self_loop)


def _compute_contributions(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    last_salted_id = when(
        col("id") == _HUB_ID, _HUB_ID - _HUB_SALT_BUCKETS + 1
    ).otherwise(col("id"))
    sources = scores.withColumn("id", explode(sequence("id", last_salted_id)))
    joined = sources.hint("shuffle_hash").join(transitions, "id")
    return joined.select("to", col("score") * col("share")).toDF("id", "score")


def _compute_residual(scores: DataFrame, transitions: DataFrame) -> float:
    signed_scores = _compute_contributions(scores, transitions).union(
        scores.select("id", -col("score"))
    )
    node_residuals = signed_scores.groupBy("id").agg(
        F.abs(F.sum("score")).alias("change")
    )
    return node_residuals.agg(F.sum("change")).first()[0]
