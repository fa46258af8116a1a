"""Approximate nearest neighbour search using learned partitions (Dong et al., 2020).

The k-NN graph of a bounded sample is split into balanced partitions, and a small classifier is
trained to predict them. Each vector is stored in its most probable partition. A query probes its
most probable partitions and ranks their vectors by exact Euclidean distance. The number of probes
is tuned by measuring recall against an exhaustive search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    mode,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tradeflow.llm.arrays import RaggedArray, lengths_to_offsets, run_offsets
from tradeflow.llm.batches import map_tiles, with_computed_columns
from tradeflow.llm.graph_partition import partition_graph, build_knn_graph
from tradeflow.llm.network import MlpClassifier
from tradeflow.llm.rows import bounded_sample
from tradeflow.runtime.scratch import materialize

# Approximate number of scalar values per block. A task compares an index block with a query block.
BLOCK_VALUES = 1024 * 1024

_GRAPH_DEGREE = 10
_MIN_SAMPLE_PER_PARTITION = 32
_HIDDEN_UNITS, _STEPS, _DECAY = 128, 600, 2e-3
_QUERIES_PER_STEP = 128


@dataclass(frozen=True)
class PartitionIndex:
    """Valid vectors as ``id, vector, partition``, plus a router that maps queries to partitions.

    ``recall`` is the fraction of true neighbours that the trial queries found with ``probes``. An
    empty index has no router.
    """

    vectors: DataFrame
    dimensions: int
    router: MlpClassifier | None
    sizes: np.ndarray
    probes: int
    recall: float

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        probes: int | None = None,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest vectors found per query.

        ``score`` is the Euclidean distance. Ties go to the smaller id, and the vector with the
        query's own id is excluded. More partitions are probed if the first hold too few vectors,
        so a query gets fewer than ``k`` results only if the index has no more. Probing all
        partitions makes the search exhaustive. Queries are validated and deduplicated as in
        ``build_index``, and invalid ones return no rows.
        """
        queries = _deduplicate_by_id(
            _filter_valid_vectors(queries, id_column, vector_column), self.dimensions
        )
        queries = queries.where(lit(self.router is not None))
        routed = self._routed(queries, k, self.probes if probes is None else probes)
        return self._nearest(routed, k).select("query_id", "rank", "vec_id", "score")

    def _routed(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Add a ``route`` column listing the partitions to probe, by descending probability."""
        route = partial(_route_queries, self.router, self.sizes, probes, k + 1)
        routed = with_computed_columns(
            queries, col("vector"), route, "route array<int>"
        )
        return materialize(routed, "routed-queries")

    def _nearest(self, routed: DataFrame, k: int) -> DataFrame:
        """Rank each partition's blocks against its query blocks, then merge the top k per query."""
        probes_df = routed.select(
            "id", "vector", posexplode("route").alias("probe", "partition")
        )
        max_block_rows = max(BLOCK_VALUES // self.dimensions, 1)
        # Cap blocks at twice the mean partition size to spread a skewed partition across tasks.
        index_block_rows = min(max_block_rows, max(2 * self.sizes.mean(), 1))
        n_index_blocks = _partition_block_count(self.sizes, index_block_rows)
        n_query_blocks = _partition_block_count(
            _partition_sizes(probes_df, len(self.sizes)), max_block_rows
        )

        def assign_tiles(
            df: DataFrame, index_block: Column, query_block: Column
        ) -> DataFrame:
            df = df.where((n_index_blocks > 0) & (n_query_blocks > 0))
            df = df.select(
                "*", index_block.alias("stored"), query_block.alias("asking")
            )
            tile = xxhash64("partition", "stored", "asking").alias("tile")
            return df.select(tile, "probe", "id", "vector")

        index_df = self.vectors.withColumn("probe", lit(-1))
        tiles = assign_tiles(
            index_df, _assign_block(n_index_blocks), _explode_blocks(n_query_blocks)
        ).union(
            assign_tiles(
                probes_df,
                _explode_blocks(n_index_blocks),
                _assign_block(n_query_blocks),
            )
        )
        schema = "query_id long, probe int, vec_id long, score double"
        candidates = map_tiles(tiles, ["probe"], partial(_rank_tiles, k), schema)
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.withColumn("rank", rank).where(col("rank") <= k)

    def _calibrated(
        self, trials_df: DataFrame, k: int, target_recall: float
    ) -> PartitionIndex:
        """Return the index with the fewest probes that reach ``target_recall`` on trial queries."""
        ground_truth = self._nearest(self._routed(trials_df, k, len(self.sizes)), k)
        cum_hits = _partition_sizes(
            ground_truth.selectExpr("probe AS partition"), len(self.sizes)
        ).cumsum()
        if not cum_hits[-1]:
            return self
        last_probe = int(np.searchsorted(cum_hits, target_recall * cum_hits[-1]))
        return replace(
            self,
            probes=last_probe + 1,
            recall=float(cum_hits[last_probe] / cum_hits[-1]),
        )


def build_index(
    embeddings: DataFrame,
    partitions: int = 256,
    sample_size: int = 8192,
    target_recall: float = 0.98,
    trial_queries: int = 256,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> PartitionIndex:
    """Index all valid rows, fitting the router on at most ``sample_size`` vectors.

    The number of probes is the minimum that reaches ``target_recall`` (recall@k against all rows),
    measured by using ``trial_queries`` indexed vectors as queries.

    A row is dropped if its integer id is null, or if its vector is null, is all zeros, contains a
    null or non-finite value, or differs from the most common length. Duplicate ids keep the minimum
    vector. Other columns are ignored, and searching an empty index returns no rows.
    """
    valid_df = _filter_valid_vectors(embeddings, id_column, vector_column)
    dimensions = valid_df.agg(mode(size("vector"), deterministic=True)).first()[0] or 1
    vectors = materialize(_deduplicate_by_id(valid_df, dimensions), "vectors")
    sample = bounded_sample(vectors.select("vector"), sample_size, "vector")
    sample = sample.withColumn("order", xxhash64("vector")).toArrow().sort_by("order")
    partitions = max(min(partitions, len(sample) // _MIN_SAMPLE_PER_PARTITION), 1)
    router = (
        _fit_router(_to_matrix(sample["vector"].combine_chunks()), partitions)
        if sample
        else None
    )

    def assign_partitions(batch: pa.Array) -> list[np.ndarray]:
        return [
            router.log_probabilities(_to_matrix(batch)).argmax(axis=1).astype(np.int32)
        ]

    index_df = materialize(
        with_computed_columns(
            vectors, col("vector"), assign_partitions, "partition int"
        ),
        "index",
    )
    sizes = _partition_sizes(index_df, partitions)
    exhaustive = PartitionIndex(
        index_df, dimensions, router, sizes, probes=partitions, recall=1.0
    )
    trials_df = bounded_sample(vectors, trial_queries, "id")
    return exhaustive._calibrated(trials_df, k, target_recall)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(col(id_column).cast("long"), vector_column).toDF("id", "vector")
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return df.where(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )


def _deduplicate_by_id(df: DataFrame, dimensions: int) -> DataFrame:
    valid_df = df.where(size("vector") == dimensions)
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _partition_sizes(df: DataFrame, partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(partitions)])


def _partition_block_count(sizes: np.ndarray, block_rows: float) -> Column:
    """Return the number of blocks in each row's partition."""
    return lit(np.ceil(sizes / block_rows).astype(np.int32))[col("partition")]


def _assign_block(n_blocks: Column) -> Column:
    return pmod(F.hash("id"), n_blocks)


def _explode_blocks(n_blocks: Column) -> Column:
    return explode(sequence(lit(0), n_blocks - 1))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return (
        RaggedArray.from_arrow(vectors).values.reshape(len(vectors), -1).astype(float)
    )


def _fit_router(sample: np.ndarray, partitions: int) -> MlpClassifier:
    """Train a classifier to predict which partitions contain each vector's neighbours."""
    graph = build_knn_graph(sample, _GRAPH_DEGREE)
    labels = partition_graph(sample, graph, partitions)
    targets = np.zeros((len(sample), partitions))
    np.add.at(
        targets, (np.arange(len(sample))[:, None], labels[graph]), 1 / graph.shape[1]
    )
    return MlpClassifier.fit(sample, targets, _HIDDEN_UNITS, _STEPS, _DECAY)


def _route_queries(
    router: MlpClassifier,
    sizes: np.ndarray,
    probes: int,
    min_vectors: int,
    queries: pa.Array,
) -> list[pa.Array]:
    routes = np.argsort(
        -router.log_probabilities(_to_matrix(queries)), axis=1, kind="stable"
    )
    n_preceding_vectors = sizes[routes].cumsum(axis=1) - sizes[routes]
    is_probed = (np.arange(len(sizes)) < probes) | (n_preceding_vectors < min_vectors)
    return [
        RaggedArray(
            routes[is_probed].astype(np.int32),
            lengths_to_offsets(is_probed.sum(axis=1)),
        ).to_lists()
    ]


def _rank_tiles(k: int, tiles: pa.RecordBatch) -> Iterator[tuple]:
    ids = tiles["id"].to_numpy()
    probes = tiles["probe"].to_numpy()
    vectors = _to_matrix(tiles["vector"])
    for start, stop in pairwise(run_offsets(tiles["tile"].to_numpy())):
        first_query = start + np.searchsorted(probes[start:stop], 0)
        if start < first_query < stop:
            index_rows = slice(start, first_query)
            query_rows = slice(first_query, stop)
            results = _nearest_in_tile(
                ids[index_rows],
                vectors[index_rows],
                ids[query_rows],
                vectors[query_rows],
                k,
            )
            neighbours, distances = zip(*results, strict=True)
            query_idx = np.repeat(
                np.arange(first_query, stop), [len(hits) for hits in neighbours]
            )
            yield ids[query_idx], probes[query_idx], np.concatenate(
                neighbours
            ), np.concatenate(distances)


def _nearest_in_tile(
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and distances of each query's nearest neighbours.

    A matrix product selects candidates, with a tolerance for rounding error. Their distances are
    then recomputed from the vector differences, so identical vectors tie exactly.
    """
    sq_norms = np.einsum("nd,nd->n", vectors, vectors)
    kth = min(k, len(ids) - 1)
    for start in range(0, len(queries), _QUERIES_PER_STEP):
        chunk = slice(start, start + _QUERIES_PER_STEP)
        approx_scores = sq_norms - 2 * queries[chunk] @ vectors.T
        tolerance = 1e-12 * (
            sq_norms.max() + np.einsum("qd,qd->q", queries[chunk], queries[chunk])
        )
        is_pruned = (
            approx_scores
            > (np.partition(approx_scores, kth)[:, kth] + tolerance)[:, None]
        )
        is_excluded = is_pruned | (ids == query_ids[chunk, None])
        for query, excluded in zip(queries[chunk], is_excluded, strict=True):
            candidates = np.flatnonzero(~excluded)
            distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
            top_k = np.lexsort((ids[candidates], distances))[:k]
            yield ids[candidates[top_k]], distances[top_k]
