"""Shared DataFrame helpers for text sanitization, row keys, sampling and salted aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

# Maximum number of salt buckets per group, used to spread hot keys across tasks.
N_SALT_BUCKETS = 1024


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids.

    Only rows with the same id and text share a key. Keys sort by id, nulls last.
    """
    return struct(
        isnull(id_column).alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_column).alias("content"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_group_totals(
    df: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Join per-group ``aggregates`` onto each row, dropping groups that fail ``having``.

    Unlike a window, this avoids shuffling a whole group to one task. The aggregates are computed
    first, then replicated for each ``salt`` (a hash of ``salt_columns``) present in the group. The
    result keeps the ``salt`` column. ``key`` must not be null, and ``df`` is read twice.
    """
    salted = df.withColumn("salt", pmod(F.hash(*salt_columns), lit(N_SALT_BUCKETS)))
    groups = salted.groupBy(key).agg(*aggregates, collect_set("salt").alias("salt"))
    if having is not None:
        groups = groups.where(having)
    return salted.join(
        groups.withColumn("salt", explode("salt")).hint("merge"), [key, "salt"]
    )


def bounded_sample(
    df: DataFrame, size: int, *key_columns: str, seed: int = 0
) -> DataFrame:
    """Sample at most ``size`` rows with distinct ``key_columns`` by hash, independent of row order.

    The cutoff is computed from the hashes alone, so only sampled rows are shuffled in full.
    """
    hash_column = unique_column_name(df, "ticket")
    hashed = df.withColumn(hash_column, xxhash64(lit(seed), *key_columns))
    lowest_hashes = (
        hashed.select(hash_column).distinct().orderBy(hash_column).limit(size)
    )
    cutoff = lowest_hashes.agg(F.max(hash_column)).first()[0]
    return (
        hashed.where(col(hash_column) <= lit(cutoff))
        .dropDuplicates([hash_column])
        .drop(hash_column)
    )
