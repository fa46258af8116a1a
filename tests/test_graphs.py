import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import numpy as np

from tests.support import assert_same_rows, create_df
from tradeflow.columns import CHANNEL, CONSUMER, EXPORTER, SOURCE, TONNES, YEAR
from tradeflow.operators.graphs import connected_components, pagerank
from tradeflow.plans.inputs import Study
from tradeflow.plans.trade import trade_centrality


def solve_exact_pagerank(edges, damping):
    """Compute exact PageRank scores by solving the linear system."""
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.array([[edges.get((src, dst), 0.0) for dst in nodes] for src in nodes])
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(nodes), (1 - damping) / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T, teleport_vector
    )
    return zip(nodes, scores.tolist(), strict=True)


def test_trade_centrality_matches_exact_pagerank_per_year(spark, odd_release):
    edges_by_year = defaultdict(Counter)
    for row in Study(spark, odd_release).extract().collect():
        if "foreign" in (row[CHANNEL] or "") and (row[TONNES] or 0) > 0:
            for edge in ((row[SOURCE], row[EXPORTER]), (row[EXPORTER], row[CONSUMER])):
                if None not in edge and edge[0] != edge[1]:
                    edges_by_year[row[YEAR]][edge] += row[TONNES]
    expected = [
        (year, *score)
        for year, edges in edges_by_year.items()
        for score in solve_exact_pagerank(edges, 0.85)
    ]
    assert_same_rows(trade_centrality(spark, odd_release), expected)


def test_pagerank_matches_exact_solution_on_complete_and_chain_graphs(spark):
    rng = random.Random(5)
    country_codes = [f"c{n}" for n in range(200)]
    graphs = {
        "complete": {
            edge: rng.lognormvariate(0, 3) for edge in permutations(country_codes, 2)
        },
        "chain": dict.fromkeys(pairwise(country_codes), 1.0),
        None: {("a", "b"): 3.0, ("a", "c"): 1.0, ("b", "a"): 2.0, ("d", "a"): 5.0},
    }
    rows = [
        (graph, *edge, weight)
        for graph, edges in graphs.items()
        for edge, weight in edges.items()
    ]
    edges_df = create_df(
        spark, "graph string, src string, dst string, weight double", rows
    )
    scores_df = pagerank(edges_df, ["graph"])
    expected = [
        (graph, *score)
        for graph, edges in graphs.items()
        for score in solve_exact_pagerank(edges, 0.85)
    ]
    assert_same_rows(scores_df, expected)


def test_connected_components_match_disjoint_set_reference(spark):
    rng = random.Random(3)
    chain = rng.sample([*(f"n{n}" for n in range(198)), "Z", "Å"], 200)
    graphs = {
        "chain": list(pairwise(chain)),
        "complete": list(permutations(chain, 2)),
        "pair": [("b", "a"), ("a", "b")],
        None: [("loop", "loop"), *(rng.choices(chain, k=2) for _ in range(120))],
    }
    expected = []
    for graph, edges in graphs.items():
        component_by_node = {}
        for src, dst in edges:
            component = component_by_node.get(src, {src}) | component_by_node.get(
                dst, {dst}
            )
            component_by_node.update(dict.fromkeys(component, component))
        expected += [
            (graph, node, min(nodes), len(nodes))
            for node, nodes in component_by_node.items()
        ]
    rows = [(graph, *edge) for graph, edges in graphs.items() for edge in edges]
    edges_df = create_df(spark, "graph string, src string, dst string", rows)
    assert_same_rows(connected_components(edges_df, ["graph"]), expected)
