"""Table size estimation for choosing join strategies and partition counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    map_entries,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tradeflow.runtime.scratch import materialize

# Maximum decoded size, in bytes, of a table that is broadcast.
BROADCAST_LIMIT = 32 * 1024 * 1024

# Per-row overhead in a hash table, and the minimum size of each value.
_ROW_BYTES, _SLOT_BYTES = 48, 8

_BYTES_PER_HEAVY_TASK = 1024 * 1024

_MAX_REMEMBERED_SIZES = 1024
_decoded_size_cache: dict[tuple, int] = {}


def is_small(table: DataFrame) -> bool:
    """Return whether the table's decoded size is within ``BROADCAST_LIMIT``.

    Spark's estimate is based on compressed files, which may expand 100x when decoded, so it is only
    used to reject large tables. A table that passes is cheap to scan and is measured directly.
    """
    estimated_bytes = _estimate_table_bytes(table)
    if estimated_bytes > BROADCAST_LIMIT:
        return False
    cache_key = (table.semanticHash(), estimated_bytes, frozenset(table.inputFiles()))
    size_bytes = _decoded_size_cache.get(cache_key)
    if size_bytes is None:
        if len(_decoded_size_cache) >= _MAX_REMEMBERED_SIZES:
            _decoded_size_cache.clear()
        size_bytes = _decoded_size_cache[cache_key] = decoded_bytes(table)
    return size_bytes <= BROADCAST_LIMIT


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is within the limit, or a sort-merge join hint otherwise.

    The merge hint prevents Spark from auto-broadcasting the table based on its file sizes.
    """
    return broadcast(table) if is_small(table) else table.hint("merge")


def materialize_if_large(table: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Materialize the table to scratch space if its estimated size exceeds ``BROADCAST_LIMIT``.

    Spark's estimates ignore the rows removed by filters and aggregations. Once materialized, an
    aggregate of a large table can be measured without rescanning that table.

    Pass ``keys`` if those columns are also read separately. Such a table has multiple consumers, so
    it is always materialized. The write also measures the keys, saving a scan in :func:`is_small`.
    """
    if keys:
        return _materialize_with_size(table, keys)
    return (
        table
        if _estimate_table_bytes(table) <= BROADCAST_LIMIT
        else materialize(table, "lookup")
    )


def repartition_for_parallelism(table: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a step that is compute-heavy relative to its input size.

    AQE would coalesce such an input into a few tasks. This ensures at least one task per core.
    """
    spark = table.sparkSession
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = min(
        max_partitions, _estimate_table_bytes(table) // _BYTES_PER_HEAVY_TASK
    )
    return table.repartition(
        max(target_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def decoded_bytes(table: DataFrame) -> int:
    """Estimate the memory that the rows occupy in a join's hash table. Triggers a full scan."""
    row_bytes = _estimate_value_bytes(struct("*"), table.schema) + _ROW_BYTES
    return table.agg(F.sum(row_bytes)).collect()[0][0] or 0


def _materialize_with_size(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    row_bytes = (
        _estimate_value_bytes(struct(*keys), table.select(*keys).schema) + _ROW_BYTES
    )
    observation = Observation()
    materialized_df = materialize(
        table.observe(observation, F.sum(row_bytes).alias("bytes")), "lookup"
    )
    if len(_decoded_size_cache) >= _MAX_REMEMBERED_SIZES:
        _decoded_size_cache.clear()
    keys_df = materialized_df.select(*keys)
    cache_key = (
        keys_df.semanticHash(),
        _estimate_table_bytes(keys_df),
        frozenset(keys_df.inputFiles()),
    )
    _decoded_size_cache[cache_key] = observation.get["bytes"] or 0
    return materialized_df


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = lit(_SLOT_BYTES).cast("long")
    if isinstance(kind, StructType):
        value_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            slot_bytes,
        )
    elif isinstance(kind, StringType | BinaryType):
        value_bytes = slot_bytes + octet_length(value)
    elif isinstance(kind, ArrayType):
        value_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
    elif isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        value_bytes = _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    else:
        return slot_bytes
    return coalesce(value_bytes, slot_bytes)


def _estimate_table_bytes(table: DataFrame) -> int:
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
