from collections import Counter
from random import Random

import pytest

from feedtide.operators.graph import connected_components, page_rank, find_roots
from tests.support import brute_force


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(0)
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, node) for node in range(1000, 1200)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(220)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(actual) == len(nodes)
    assert brute_force.groups(nodes, actual) == brute_force.groups(nodes, edges)
    assert len({component for _, component in actual}) == len(
        brute_force.groups(nodes, edges)
    )


def test_find_roots_on_deep_and_branching_trees(spark):
    parents = [(node, node - 1) for node in range(1, 70)] + [
        (101, 100),
        (102, 101),
        (103, 101),
    ]
    actual = (
        find_roots(spark.createDataFrame(parents, "node int, parent int"))
        .drop("parent")
        .collect()
    )
    expected_deep_tree = [(node, 0, node) for node in range(1, 70)]
    assert sorted(actual) == expected_deep_tree + [
        (101, 100, 1),
        (102, 100, 2),
        (103, 100, 2),
    ]


@pytest.mark.parametrize(
    "edges",
    [{}, {"ab": 3, "ac": 1, "bc": 1}, {"ab": 1, "ba": 1, "ca": 1, "da": 1}],
    ids=["no edges", "dead ends", "a closed cycle"],
)
def test_page_rank_converges_to_fixed_point(spark, edges):
    weights = Counter({tuple(edge): weight for edge, weight in edges.items()})
    nodes_df = spark.createDataFrame([(node,) for node in "abcd"], "node string")
    edge_rows = [(*edge, weight) for edge, weight in weights.items()]
    scores_df = page_rank(
        nodes_df,
        spark.createDataFrame(edge_rows, "source string, target string, weight long"),
    )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.compute_page_rank(list("abcd"), weights), rel=1e-10
    )
