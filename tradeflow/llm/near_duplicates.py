"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Documents with identical shingle sets collapse into one *node*. Nodes with a matching signature
band share a *bucket*. Buckets are split into *blocks* of bounded size, and a task only compares the
two blocks of a *tile*: first by signature, batch by batch (BayesLSH-Lite, Satuluri and
Parthasarathy, 2012), and then by full shingle set for the remaining candidates.

The first pass compares each node with one *hub*, the best-connected node it shares a bucket with.
This links any number of near-duplicates of one document in linear time. A second pass compares all
same-bucket pairs that the first did not link, so no edges are lost in large buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    signum,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tradeflow.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tradeflow.llm.batches import map_tiles, with_computed_columns
from tradeflow.llm.components import connected_components
from tradeflow.llm.minhash import MinHash
from tradeflow.llm.rows import N_SALT_BUCKETS, row_key, sanitize_text, with_group_totals
from tradeflow.runtime.scratch import materialize
from tradeflow.runtime.sizing import broadcast_if_small, is_small

# A block holds about this many nodes, or fewer if their sets would exceed this many shingles.
BLOCK_NODES, BLOCK_SHINGLES = 128, 1024 * 1024

# A tile compares left nodes with right nodes, or all pairs if a block is paired with itself.
_LEFT, _BOTH, _RIGHT = -1, 0, 1

_PAIRS_PER_STEP = 32 * 1024


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    it equals the row's id. Null or blank texts match nothing. Each row is compared on its own
    full text, so duplicate rows get identical results. Rows with a null id are matched normally,
    but ``component_id`` is null only if no member has an id. Other columns are ignored, and empty
    input gives an empty result.
    """
    sketches, nodes = _build_sketches(docs, minhash, id_column, text_column)
    groups = _find_duplicate_groups(docs, nodes, minhash, id_column, text_column)
    groups = groups.select(
        "fingerprint", "keeper", explode("row_salts").alias("row_salt")
    )
    return sketches.join(groups.hint("merge"), ["fingerprint", "row_salt"]).select(
        col("key.id").alias(id_column),
        "n_shingles",
        col("keeper.id").alias("component_id"),
        col("key.id").eqNullSafe(col("keeper.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the smallest id is kept, with ties broken by a hash of the text. Among rows with
    the same id and text, the choice is arbitrary.

    Texts are not shuffled if the duplicate keys can be broadcast. Otherwise they are shuffled
    once, after map-side deduplication.
    """
    sketches, nodes = _build_sketches(docs, minhash, id_column, text_column)
    duplicate_keys = _find_duplicate_keys(
        sketches, _find_duplicate_groups(docs, nodes, minhash, id_column, text_column)
    )
    # Materialized fields are all nullable. An implicit cast in the join would add a second shuffle.
    key = row_key(id_column, text_column).cast(duplicate_keys.schema["key"].dataType)
    keyed_df = docs.select(key, struct("*")).toDF("key", "row")
    if is_small(duplicate_keys):
        unique_df = keyed_df.join(broadcast(duplicate_keys), "key", "left_anti")
        repeated_df = keyed_df.join(
            broadcast(duplicate_keys.where("one_stays")), "key", "left_semi"
        )
        return unique_df.union(repeated_df.dropDuplicates(["key"])).select("row.*")
    keys_to_drop = duplicate_keys.where("NOT one_stays").hint("merge")
    return (
        keyed_df.dropDuplicates(["key"])
        .join(keys_to_drop, "key", "left_anti")
        .select("row.*")
    )


def _find_duplicate_keys(sketches: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the keys with rows to drop: all but one row if ``one_stays``, otherwise all rows."""
    canonical_keys = groups.where("key = keeper").select(
        "key", lit(True).alias("one_stays")
    )
    key_counts = (
        sketches.groupBy("key")
        .count()
        .join(canonical_keys.hint("merge"), "key", "left")
    )
    duplicate_keys = key_counts.fillna({"one_stays": False}).where(
        "count > 1 OR NOT one_stays"
    )
    return materialize(duplicate_keys.drop("count"), "surplus-keys")


def _build_sketches(
    docs: DataFrame, minhash: MinHash, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return per-row signatures and one node per shingle set, with an id and minimum row key."""

    def compute_sketches(texts: pa.Array) -> tuple:
        sets = minhash.shingle_sets(RaggedArray.from_arrow(texts))
        fingerprints = [
            hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
        ]
        return (
            sets.lengths,
            fingerprints,
            [row.tobytes() for row in minhash.signatures(sets)],
        )

    schema = "n_shingles long, fingerprint binary, signature binary"
    sketches = with_computed_columns(
        _select_key_and_text(docs, id_column, text_column),
        col("text"),
        compute_sketches,
        schema,
    )
    blank_text_fingerprint = when(col("n_shingles") == 0, unhex(md5(to_json("key"))))
    sketches = sketches.drop("text").withColumns(
        {
            "fingerprint": coalesce(blank_text_fingerprint, "fingerprint"),
            "row_salt": pmod(
                F.hash(monotonically_increasing_id()), lit(N_SALT_BUCKETS)
            ),
        }
    )
    sketches = materialize(sketches, "sketches")
    nodes = sketches.groupBy("fingerprint", "n_shingles").agg(
        F.min("key").alias("key"),
        first("signature").alias("signature"),
        collect_set("row_salt").alias("row_salts"),
    )
    return sketches, materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )


def _find_duplicate_groups(
    docs: DataFrame,
    nodes: DataFrame,
    minhash: MinHash,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Add ``keeper`` to each node: the minimum row key in its connected component."""
    members = materialize(_find_shared_buckets(nodes, minhash), "bucket-members")
    candidates = nodes.join(members.select("node").distinct(), "node")
    candidates = materialize(
        candidates.select("node", "key", "signature"), "candidates"
    )
    shingle_sets = _build_shingle_sets(
        _select_key_and_text(docs, id_column, text_column), candidates, minhash
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        tiles = tiles.join(candidates.select("node", "signature").hint("merge"), "node")
        schema = "tile long, node long, label long, partners array<long>"
        screened = map_tiles(
            tiles, ["side"], partial(_screen_candidates, minhash), schema
        )
        screened = screened.join(shingle_sets.hint("merge"), "node")
        edges = map_tiles(
            screened,
            ["node"],
            partial(_verify_candidates, minhash),
            "label long, node long",
        )
        return materialize(edges, "links")

    hub_edges = find_edges(_assign_hub_tiles(members))
    labelled = members.join(hub_edges, "node", "left")
    remaining_edges = find_edges(
        _assign_remaining_tiles(labelled.withColumn("label", coalesce("label", "node")))
    )
    components = nodes.join(
        connected_components(hub_edges.union(remaining_edges)), "node", "left"
    )
    components = components.withColumn("root", coalesce("root", "node"))
    return with_group_totals(components, "root", ["node"], F.min("key").alias("keeper"))


def _select_key_and_text(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    return docs.select(
        row_key(id_column, text_column), sanitize_text(text_column)
    ).toDF("key", "text")


def _find_shared_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per member of each multi-node bucket; ``reach`` sums a node's bucket sizes."""
    band = explode(sequence(lit(0), lit(minhash.bands - 1))).alias("band")
    hashes = substring(
        "signature", col("band") * minhash.band_rows + 1, minhash.band_rows
    )
    weight = greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_NODES))
    entries = nodes.where("n_shingles > 0").select("*", band)
    entries = entries.select(
        "node", "band", weight.alias("weight"), xxhash64("band", hashes).alias("bucket")
    )
    totals = count("*").alias("size"), F.sum("weight").alias("bucket_weight")
    members = with_group_totals(
        entries, "bucket", ["node"], *totals, having=col("size") > 1
    )
    total_bucket_size = F.sum("size").over(Window.partitionBy("node"))
    return members.withColumn("reach", total_bucket_size).drop("size", "salt")


def _build_shingle_sets(
    keyed_df: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute each candidate node's full shingle set from the text of one of its rows."""

    def compute_shingles(texts: pa.Array) -> list[pa.Array]:
        return [minhash.shingle_sets(RaggedArray.from_arrow(texts)).to_binary()]

    texts = keyed_df.join(broadcast_if_small(candidates.select("key", "node")), "key")
    sets = with_computed_columns(
        texts, col("text"), compute_shingles, "shingles binary"
    )
    return materialize(
        sets.select("node", "shingles").dropDuplicates(["node"]), "shingle-sets"
    )


def _assign_hub_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each node with the highest-``reach`` node across all its buckets."""
    hubs = members.groupBy("bucket", "bucket_weight").agg(
        F.max(struct("reach", "node")).alias("hub")
    )
    hub_assignments = (
        _join_bucket_stats(members, hubs)
        .groupBy("node")
        .agg(F.max(struct("hub", "bucket_weight", "bucket")).alias("best"))
        .select("node", "best.*")
        .where("node != hub.node")
    )
    tiles = hub_assignments.select(
        xxhash64("bucket", _block(_n_blocks(col("bucket_weight")))).alias("tile"),
        expr(f"stack(2, hub.node, {_LEFT}, node, {_RIGHT}) AS (node, side)"),
    )
    return tiles.distinct().withColumns({"label": col("node"), "band": lit(0)})


def _assign_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles for all same-bucket pairs, except where both have the bucket's dominant label.

    Dominant-label blocks are numbered after the minority-label blocks and paired only with those.
    """
    mixed_buckets = (
        members.groupBy("bucket", "bucket_weight", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket", "bucket_weight")
        .agg(F.max(struct("weight", "label")).alias("main"))
        .where("main.weight < bucket_weight")
    )
    n_dominant = _n_blocks(col("main.weight"))
    n_minority = _n_blocks(col("bucket_weight") - col("main.weight"))
    is_dominant = col("label") == col("main.label")
    own_block = when(is_dominant, n_minority + _block(n_dominant)).otherwise(
        _block(n_minority)
    )
    other_blocks = sequence(
        lit(0), when(is_dominant, n_minority).otherwise(n_minority + n_dominant) - 1
    )
    return (
        _join_bucket_stats(members, mixed_buckets)
        .select("*", own_block.alias("own"), explode(other_blocks).alias("other"))
        .select(
            xxhash64("bucket", least("own", "other"), greatest("own", "other")).alias(
                "tile"
            ),
            "node",
            signum(col("own") - col("other")).cast("int").alias("side"),
            "label",
            "band",
        )
    )


def _join_bucket_stats(members: DataFrame, bucket_stats: DataFrame) -> DataFrame:
    """Join members to one row of stats per bucket, salting the join key by block count."""
    n_salts = least(_n_blocks(col("bucket_weight")), lit(N_SALT_BUCKETS))
    salted_stats = bucket_stats.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    salted_members = members.withColumn("salt", _block(n_salts))
    return salted_members.join(
        salted_stats.drop("bucket_weight").hint("merge"), ["bucket", "salt"]
    )


def _n_blocks(weight: Column) -> Column:
    return ceil(weight / BLOCK_SHINGLES)


def _block(n_blocks: Column) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _screen_candidates(minhash: MinHash, tiles: pa.RecordBatch) -> Iterator[tuple]:
    """Yield the tile rows that belong to a candidate pair that passes Bayesian pruning.

    Pairs that match in a band earlier than their tile's are handled by that band's tile instead.
    """
    tile, node, side, label, band = (
        tiles[name].to_numpy() for name in ("tile", "node", "side", "label", "band")
    )
    signatures = RaggedArray.from_arrow(tiles["signature"]).values.reshape(
        len(tiles), -1
    )
    band_keys = minhash.band_keys(signatures)
    left_chunks, right_chunks = [], []
    for left, right in _iter_candidate_pairs(tile, side):
        first_shared_band = (band_keys[left] == band_keys[right]).argmax(axis=1)
        should_compare = (label[left] != label[right]) & (
            first_shared_band >= band[left]
        )
        left = left[should_compare]
        right = right[should_compare]
        passed = minhash.survivors(signatures, left, right)
        left_chunks.append(left[passed])
        right_chunks.append(right[passed])
    left = np.concatenate(left_chunks)
    right = np.concatenate(right_chunks)
    paired_rows = np.union1d(left, right)
    partners = RaggedArray(
        node[right], np.append(np.searchsorted(left, paired_rows), len(left))
    )
    yield tile[paired_rows], node[paired_rows], label[paired_rows], partners.to_lists()


def _iter_candidate_pairs(
    tile: np.ndarray, side: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs to compare in bounded chunks. Each tile must be sorted by side."""
    tile_stops, side_stops = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (run_offsets(tile), run_offsets(tile, side))
    )
    rows = np.arange(len(tile))
    right_starts = np.where(side == _BOTH, rows + 1, side_stops)
    counts = tile_stops - right_starts
    for start, stop in pairwise(
        run_offsets(lengths_to_offsets(counts)[:-1] // _PAIRS_PER_STEP)
    ):
        chunk = slice(start, stop)
        yield np.repeat(rows[chunk], counts[chunk]), concat_ranges(
            right_starts[chunk], counts[chunk]
        )


def _verify_candidates(minhash: MinHash, tiles: pa.RecordBatch) -> Iterator[tuple]:
    """Yield edges between the labels of pairs that pass the exact Jaccard check.

    Uses union-find to skip pairs that are already connected.
    """
    shingle_bytes = RaggedArray.from_arrow(tiles["shingles"])
    sets = RaggedArray(shingle_bytes.values.view(np.uint64), shingle_bytes.offsets // 8)
    labels = tiles["label"].to_numpy().tolist()
    row_by_node = {
        node: row for row, node in enumerate(tiles["node"].to_numpy().tolist())
    }
    parents: dict[int, int] = {}

    def find_root(row: int) -> int:
        label = labels[row]
        while (parent := parents.get(label, label)) != label:
            parents[label] = parents.get(parent, parent)
            label = parents[label]
        return label

    edges = []
    for row, partners in enumerate(RaggedArray.from_arrow(tiles["partners"])):
        root = find_root(row)
        unconnected = [
            row_by_node[node]
            for node in partners.tolist()
            if find_root(row_by_node[node]) != root
        ]
        if not unconnected:
            continue
        candidates = np.array(unconnected)
        for other in candidates[
            minhash.are_similar(sets[row], sets.take(candidates))
        ].tolist():
            if find_root(other) != root:
                parents[find_root(other)] = root
                edges.append((labels[row], labels[other]))
    yield tuple(np.array(edges, np.int64).reshape(-1, 2).T)
