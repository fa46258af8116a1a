"""PageRank and connected components for many graphs in parallel, one graph per group key.

Edges have non-null ``src`` and ``dst`` columns. Nodes are countries and flows are pre-aggregated per
pair, so about 200 country codes bound each graph at roughly 40,000 edges regardless of the number
of flows. Spark distributes the graphs across tasks, and each is processed within a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tradeflow.operators.groups import map_groups


def pagerank(
    edges: DataFrame,
    group_keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, weighting edges by a positive ``weight``.

    Teleport probability and dangling node scores are distributed uniformly over the graph.
    Iteration stops once each graph's L1 error is guaranteed to be below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    schema = f"node {edges.schema['src'].dataType.simpleString()}, score double"
    return map_groups(
        edges,
        group_keys,
        partial(_pagerank, damping=damping, tolerance=tolerance),
        schema,
    )


def connected_components(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each ``node`` with its ``component`` (minimum node ID) and the component ``size``."""
    node_type = edges.schema["src"].dataType.simpleString()
    return map_groups(
        edges,
        group_keys,
        _components,
        f"node {node_type}, component {node_type}, size bigint",
    )


def _index_nodes(edges: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    indices, nodes = pd.factorize(
        np.concatenate([edges["src"], edges["dst"]]), sort=True
    )
    return nodes, indices[: len(edges)], indices[len(edges) :]


def _pagerank(edges: pd.DataFrame, damping: float, tolerance: float) -> pd.DataFrame:
    """Run power iteration, using the contraction factor ``damping`` to bound the error."""
    nodes, src, dst = _index_nodes(edges)
    weight = edges["weight"].to_numpy(float)
    transition_prob = damping * weight / np.bincount(src, weight)[src]
    score = np.full(len(nodes), 1 / len(nodes))
    for _ in range(math.ceil(math.log(tolerance / 2, damping))):
        contributions = np.bincount(dst, score[src] * transition_prob, len(nodes))
        prev_score = score
        score = contributions + (1 - contributions.sum()) / len(nodes)
        if np.abs(score - prev_score).sum() <= tolerance * (1 - damping) / damping:
            break
    return pd.DataFrame({"node": nodes, "score": score})


def _components(edges: pd.DataFrame) -> pd.DataFrame:
    """Run union-find with path compression, merging each tree into its minimum adjacent root."""
    nodes, src, dst = _index_nodes(edges)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame(
        {"node": nodes, "component": nodes[root], "size": np.bincount(root)[root]}
    )
