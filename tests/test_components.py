import random

import pytest

from tests.support.compare import assert_same_rows
from tillroll.operators.components import component_roots


def brute_force_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return [(node, root) for node, root in roots.items() if node != root]


def make_mixed_graph():
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(200, 300), 100)
    edges = [
        *((node, node + 1) for node in range(150)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        *((rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(110)),
        *[(700, 700), (701, 702), (702, 701)],
    ]
    rng.shuffle(edges)
    return edges


@pytest.mark.parametrize("edges_per_batch", ["1", "16", "10000"])
def test_finds_roots_of_paths_stars_and_cycles_across_batches(
    spark, configure, edges_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch})
    edges = make_mixed_graph()
    roots_df = component_roots(spark.createDataFrame(edges, "a int, b int"))
    assert_same_rows(roots_df, brute_force_roots(edges))


def test_empty_graph_returns_no_roots(spark):
    assert component_roots(spark.createDataFrame([], "a string, b string")).isEmpty()
