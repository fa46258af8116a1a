import math

import numpy as np
import pytest

from tests.llm.corpus import read_stored_rows, with_colliding_columns
from tests.support import assert_same_rows, create_df
from tradeflow.llm import neighbours, queries
from tradeflow.llm.graph_partition import partition_graph, build_knn_graph
from tradeflow.llm.neighbours import build_index


def embeddings(spark, rows):
    return with_colliding_columns(
        create_df(spark, "vec_id long, embedding array<double>", rows)
    )


def find_neighbours_brute_force(rows, k=10):
    for query_id, query in rows:
        if query_id % 100 == 0:
            candidates = sorted(
                (math.dist(query, vector), other_id)
                for other_id, vector in rows
                if other_id != query_id
            )
            for rank, (distance, vec_id) in enumerate(candidates[:k], 1):
                yield query_id, rank, vec_id, distance


def recall(results, rows):
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in find_neighbours_brute_force(rows)
    }
    assert len(results) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def generate_clustered_vectors(n_rows):
    rng = np.random.default_rng(1)
    centroids = 4 * rng.normal(size=(16, 12))
    return centroids[rng.integers(16, size=n_rows)] + rng.normal(size=(n_rows, 12))


def test_query_meets_recall_target_with_exact_distances(spark, medium_release):
    rows = read_stored_rows(medium_release, "embeddings", "vec_id", "embedding")
    results = queries.nearest_neighbours(spark, medium_release).collect()
    vectors = dict(rows)
    assert recall(results, rows) >= 0.9
    assert sorted(results) == sorted(
        results, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    for row in results:
        distance = math.dist(vectors[row.query_id], vectors[row.vec_id])
        assert row.score == pytest.approx(distance, 1e-12)


def test_index_trained_on_sample_needs_few_probes_for_clustered_vectors(spark):
    rows = list(enumerate(generate_clustered_vectors(5000).tolist()))
    df = embeddings(spark, rows)
    index = build_index(df, partitions=32, sample_size=1500)
    assert index.sizes.sum() == 5000 and index.probes <= 6 and index.recall >= 0.98
    assert recall(index.search(df.where("vec_id % 100 = 0")).collect(), rows) >= 0.95


def test_probing_all_partitions_is_exact_with_small_blocks_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 12 * 4)
    vectors = generate_clustered_vectors(900) + 1000
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = embeddings(spark, rows)
    index = build_index(df, partitions=4, trial_queries=4)
    assert_same_rows(
        index.search(df.where("vec_id % 100 = 0"), probes=4),
        find_neighbours_brute_force(rows),
    )


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (-100, [1.0, 0.0]),
    ]
    invalid_rows = [
        (100, None),
        (200, [0.0, -0.0]),
        (300, [1.0, None]),
        (400, [math.nan, 1.0]),
    ]
    invalid_rows += [
        (500, [math.inf, 1.0]),
        (600, []),
        (700, [1.0, 2.0, 3.0]),
        (None, [1.0, 1.0]),
    ]
    df = embeddings(spark, [*valid_rows, *invalid_rows, valid_rows[0], (3, [5.0, 5.0])])
    result_df = build_index(df).search(df.where("vec_id % 100 = 0"))
    assert_same_rows(result_df, find_neighbours_brute_force(valid_rows))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_when_index_has_no_other_vectors(spark, rows):
    index = build_index(embeddings(spark, rows))
    assert index.search(embeddings(spark, [(0, [1.0])])).collect() == []


def test_graph_partitions_are_balanced_with_low_edge_cut():
    vectors = generate_clustered_vectors(1500)
    graph = build_knn_graph(vectors, 10)
    partition_ids = partition_graph(vectors, graph, 6)
    assert np.bincount(partition_ids).tolist() == [250] * 6
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.12
