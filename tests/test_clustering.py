import random

import numpy as np
import pandas as pd

from tests.support import assert_same_rows, create_df
from tradeflow.columns import NAME, SOURCE, TONNES
from tradeflow.operators.clustering import cluster_producers

FAMILIES = [*((f"s{n}", f"f{n}") for n in range(6)), ("stray", None)]
IGNORED_ROWS = [
    (None, "s1", 9.0),
    ("unknown", "s1", 9.0),
    ("S1", "stray", 9.0),
    ("S1", None, 9.0),
]


def run_clustering(spark, rows, partitions=1):
    resolved_df = create_df(
        spark, f"{SOURCE} string, {NAME} string, {TONNES} double", rows + IGNORED_ROWS
    )
    taxonomy_df = create_df(spark, f"{NAME} string, family string", FAMILIES)
    return cluster_producers(resolved_df.repartition(partitions), taxonomy_df)


def test_clustering_converges_deterministically_with_sequential_ids(spark):
    rng = random.Random(5)
    rows = [
        (f"S{n % 60}", f"s{rng.randrange(6)}", rng.uniform(1, 9)) for n in range(200)
    ]
    catch_tonnes = pd.DataFrame(rows).pivot_table(2, 0, 1, "sum", fill_value=0)
    profiles = catch_tonnes.div(catch_tonnes.sum(axis=1), axis=0)
    clusters_df = run_clustering(spark, rows)
    result = clusters_df.toPandas().set_index(SOURCE).sort_index()
    centroids = profiles.groupby(result.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)

    assert result.cluster_no.unique().tolist() == list(range(1, 9))
    np.testing.assert_allclose(result.tonnes, catch_tonnes.sum(axis=1))
    np.testing.assert_allclose(
        result.distance, distances[range(60), result.cluster_no - 1], atol=1e-9
    )
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-9)
    assert_same_rows(run_clustering(spark, rows[::-1], partitions=5), clusters_df)


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    rows = [("B", "s0", 1.0), ("C", "s1", 2.0), ("A", "s1", 4.0)]
    assert_same_rows(
        run_clustering(spark, rows), [("A", 4, 1, 0), ("C", 2, 1, 0), ("B", 1, 2, 0)]
    )


def test_returns_empty_result_without_valid_sources(spark):
    assert run_clustering(spark, []).isEmpty()
