"""Null-safe joins between a large DataFrame and a smaller one.

The smaller side is broadcast only if it passes a size check. Otherwise, the joins fall back to a
shuffle that handles key skew.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
)

from tradeflow.functions.expressions import content_hash
from tradeflow.runtime.scratch import materialize
from tradeflow.runtime.sizing import (
    broadcast_if_small,
    is_small,
    materialize_if_large,
    repartition_for_parallelism,
)

# Number of salt buckets per key when a fan-out join requires a shuffle.
FAN_OUT_SALTS = 32

# A key is hot if it accounts for at least 1% of the rows, so there are at most this many.
MAX_HOT_KEYS = 100

# Maximum Bloom filter rows and 64-bit words per row, sized to fit the broadcast limit.
_FILTER_ROWS, _FILTER_WORDS = 250_007, 8


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table on ``keys``; ``how`` is inner, left, left_semi or left_anti.

    A lookup too large to broadcast uses a shuffle join, where adaptive query execution (AQE)
    splits the skewed partitions of ``df``.
    """
    if how in ("left_semi", "left_anti"):
        lookup_df = lookup_df.select(*keys)
        # Deduplicate, since AQE cannot split skewed keys on the right side of a semi or anti join.
        lookup_df = lookup_df if is_small(lookup_df) else lookup_df.distinct()
    return _join_on_keys(df, broadcast_if_small(lookup_df), keys, how)


def drop_keys(df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join against ``exclude_df``. Intended for raw rows that cannot be pre-aggregated.

    If a shuffle is required, an approximate top-k sketch first detects hot keys. Their rows may be
    exact duplicates, which no row-derived salt can distribute. They therefore skip the shuffle and
    are joined separately against the few excluded keys that could match them.
    """
    exclude_df = exclude_df.select(*keys)
    if is_small(exclude_df):
        return join_lookup(df, exclude_df, keys, "left_anti")

    # As the leading join key, the hash also resolves nearly every comparison in the join's sort.
    join_keys = ["_hash", *keys]
    df, exclude_df = (
        side.withColumn("_hash", content_hash(keys)) for side in (df, exclude_df)
    )
    n_rows, top_hashes = df.selectExpr(
        "count(*)", f"approx_top_k(_hash, {MAX_HOT_KEYS})"
    ).first()
    hot_hashes = [
        key_hash for key_hash, count in top_hashes if count * MAX_HOT_KEYS >= n_rows
    ]
    is_hot = col("_hash").isin(hot_hashes)
    result_df = join_lookup(df.where(~is_hot), exclude_df, join_keys, "left_anti")
    if hot_hashes:
        hot_exclude_df = materialize_if_large(exclude_df.where(is_hot).distinct())
        result_df = result_df.union(
            join_lookup(df.where(is_hot), hot_exclude_df, join_keys, "left_anti")
        )
    return result_df.drop("_hash")


def keep_rare_keys(
    df: DataFrame, include_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join to ``include_df``, whose keys should be distinct and match few rows of ``df``.

    If there are too many keys to broadcast, a Bloom filter prunes ``df`` before the shuffle.
    """
    include_df = include_df.select(*keys)
    if not is_small(include_df):
        df, _ = _split_by_bloom_filter(df, include_df, keys)
    return _join_on_keys(df, broadcast_if_small(include_df), keys, "left_semi")


def drop_rare_keys(
    df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the complement of :func:`keep_rare_keys`, with the same reduced shuffle."""
    if is_small(exclude_df.select(*keys)):
        return drop_keys(df, exclude_df, keys)
    candidate_df, unmatched_df = _split_by_bloom_filter(df, exclude_df, keys)
    # Materialize the candidates because the exact anti join scans them up to three times.
    return unmatched_df.union(
        drop_keys(materialize(candidate_df, "suspects"), exclude_df, keys)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a fan-out join to ``lookup_df``, distributing the output evenly across tasks.

    AQE only sees a join's input size, not its expanded output, so rows are first repartitioned
    using the ``spread_by`` columns. If ``lookup_df`` is small, a downstream aggregation whose keys
    include those columns needs no further shuffle.
    """
    if is_small(lookup_df):
        return join_lookup(
            repartition_for_parallelism(df, *spread_by), lookup_df, keys, how
        )
    salted_df = df.withColumn("_salt", pmod(F.hash(*spread_by), lit(FAN_OUT_SALTS)))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(FAN_OUT_SALTS - 1)))
    )
    # Nulls compare equal inside a struct. A null-safe comparison would not reuse the partitioning.
    salted_key = struct(*keys, "_salt")
    salted_df = salted_df.withColumn("_slot", salted_key)
    replicated_df = replicated_df.withColumn("_slot", salted_key)
    return (
        repartition_for_parallelism(salted_df, "_slot")
        .join(replicated_df.drop(*keys), "_slot", how)
        .drop("_slot", "_salt")
    )


def add_membership_flag(
    df: DataFrame, column: str, values_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if ``column`` is in the one-column ``values_df``. Nulls never match."""
    lookup_df = broadcast_if_small(values_df.toDF("_listed").distinct())
    joined_df = df.join(lookup_df, col(column) == col("_listed"), "left")
    return joined_df.withColumn(flag_col, isnotnull("_listed")).drop("_listed")


def full_outer_totals(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum the non-key columns of two DataFrames by key, with nulls where a side lacks the key.

    Equivalent to a full outer join of the two aggregates, but needs only one aggregation.
    """
    combined_df = left.unionByName(right, allowMissingColumns=True)
    return combined_df.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in combined_df.columns if c not in keys)
    )


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches without shuffling it.

    Each key in ``lookup_df`` hashes to one Bloom filter row and sets one bit in each of its words.
    """

    def add_hash_columns(input_df: DataFrame) -> DataFrame:
        input_df = input_df.withColumn("_hash", content_hash(keys))
        return input_df.withColumn("_block", pmod("_hash", lit(_FILTER_ROWS)))

    bit_masks = {
        f"_word_{n}": expr(f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))")
        for n in range(_FILTER_WORDS)
    }
    word_aggs = (bit_or(mask).alias(word) for word, mask in bit_masks.items())
    bloom_filter = materialize(
        add_hash_columns(lookup_df).groupBy("_block").agg(*word_aggs), "bloom-filter"
    )
    probed_df = add_hash_columns(df).join(broadcast(bloom_filter), "_block", "left")
    bit_checks = (col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items())
    might_match = reduce(operator.and_, bit_checks).eqNullSafe(True)
    return probed_df.where(might_match).select(*df.columns), probed_df.where(
        ~might_match
    ).select(*df.columns)


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
