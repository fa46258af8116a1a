"""Process columns with NumPy inside Spark tasks, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeflow.llm.arrays import RaggedArray, run_offsets
from tradeflow.llm.rows import unique_column_name
from tradeflow.runtime.shipping import ship_package

# Target slice size in text bytes or list elements. A slice may exceed it by at most one value.
SLICE_SIZE = 4 * 1024 * 1024


def iter_slices(array: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_SIZE`` without splitting any individual string or list."""
    starts = RaggedArray.from_arrow(array).offsets[:-1]
    for start, stop in pairwise(run_offsets(starts // SLICE_SIZE)):
        yield array[start:stop]


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to each slice of ``source``.

    Only ``source``, which must be non-null, is sent to the Python worker. Input columns with the
    same name as an output field are replaced; all others are preserved.
    """
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield pa.record_batch(
                    list(compute(batch_slice)), arrow_schema
                ).to_struct_array()

    # The UDF is pure. It is marked nondeterministic only to stop Spark inlining it in filters.
    compute_udf = arrow_udf(compute_slices, schema).asNondeterministic()
    temp_column = unique_column_name(df, "computed")
    outputs = {name: col(temp_column)[name] for name in schema.names}
    return (
        df.withColumn(temp_column, compute_udf(source))
        .withColumns(outputs)
        .drop(temp_column)
    )


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``compute`` to each task's batches. It must yield columns in ``schema_ddl`` order."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield pa.record_batch(list(columns), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_tiles(
    df: DataFrame,
    order: Sequence[str],
    compute: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Repartition by the integer ``tile`` column, sort by tile and ``order``, and run ``compute``.

    Each call receives multiple complete tiles to amortise the overhead of small ones. The caller
    is responsible for bounding tile size.
    """
    sorted_df = df.repartition("tile").sortWithinPartitions("tile", *order)

    def compute_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for tiles in _align_batches_to_tiles(batches):
            yield from compute(tiles)

    return map_batches(sorted_df, compute_tiles, schema_ddl)


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield batch[:last_tile_start]
        pending = [batch[last_tile_start:]]
    yield from pending
