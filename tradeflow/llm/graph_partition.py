"""Build a k-NN graph over a bounded sample of vectors and split it into balanced partitions."""

from __future__ import annotations

import numpy as np

_ROWS_PER_STEP = 256
_SMOOTHING_ROUNDS = 40


def build_knn_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each vector's ``degree + 1`` nearest neighbours, including itself."""
    centred = vectors - vectors.mean(axis=0)
    sq_norms = np.einsum("nd,nd->n", centred, centred)
    k = min(degree + 1, len(vectors))
    graph = np.empty((len(vectors), k), np.int64)
    for start in range(0, len(vectors), _ROWS_PER_STEP):
        batch = slice(start, start + _ROWS_PER_STEP)
        graph[batch] = np.argpartition(
            sq_norms - 2 * centred[batch] @ centred.T, k - 1
        )[:, :k]
    return graph


def partition_graph(vectors: np.ndarray, graph: np.ndarray, n_parts: int) -> np.ndarray:
    """Assign each row to a partition by recursive bisection, aiming for a small edge cut."""
    sources = np.repeat(np.arange(len(graph)), graph.shape[1])
    targets = graph.ravel()
    edges = np.stack(
        [np.concatenate([sources, targets]), np.concatenate([targets, sources])]
    )
    return _partition_recursively(vectors, edges, n_parts)


def _partition_recursively(
    vectors: np.ndarray, edges: np.ndarray, n_parts: int
) -> np.ndarray:
    labels = np.zeros(len(vectors), np.int64)
    if n_parts == 1:
        return labels
    n_left = n_parts // 2
    is_left = _bisect(vectors, edges, len(vectors) * n_left // n_parts)
    for mask, offset, count in (
        (is_left, 0, n_left),
        (~is_left, n_left, n_parts - n_left),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        labels[mask] = offset + _partition_recursively(
            vectors[mask], subgraph_edges, count
        )
    return labels


def _bisect(vectors: np.ndarray, edges: np.ndarray, left_size: int) -> np.ndarray:
    """Return a mask selecting exactly ``left_size`` rows with a small edge cut.

    Scores are initialised by projecting onto the first principal component. Each smoothing round
    recentres them on the threshold that preserves the target sizes, applies a tanh with increasing
    gain, and averages the result over each row's neighbours.
    """
    centred = vectors - vectors.mean(axis=0)
    scores = centred.sum(axis=1)
    for _ in range(_SMOOTHING_ROUNDS // 4):
        scores = centred @ (_scale_to_unit_variance(scores) @ centred)
    degrees = np.maximum(np.bincount(edges[0], minlength=len(vectors)), 1)
    for gain in np.linspace(0.5, 4, _SMOOTHING_ROUNDS):
        threshold = np.partition(scores, left_size)[left_size]
        votes = np.tanh(gain * _scale_to_unit_variance(scores - threshold))
        scores = np.bincount(edges[0], votes[edges[1]], len(vectors)) / degrees
    return np.argsort(np.argsort(scores, kind="stable")) < left_size


def _scale_to_unit_variance(values: np.ndarray) -> np.ndarray:
    return values / (values.std() or 1)
