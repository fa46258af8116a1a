"""Streaming sinks that write to workspace tables with exactly-once semantics across restarts.

Each stream stores its checkpoint in the same workspace as its target table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tradeflow.operators.joins import full_outer_totals
from tradeflow.runtime.scratch import materialize, scratch_scope
from tradeflow.runtime.session import default_settings
from tradeflow.sources.partitioned import PartitionedTable
from tradeflow.sources.published import Workspace

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamingTable:
    """A configured stream writer and a ``read`` callable that returns its output so far.

    ``settings`` holds Spark config defaults, applied at startup for keys the session has not set.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, stop, and return the table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def follow(self, every: str = "1 minute") -> StreamingQuery:
        """Process new input at the given trigger interval until the returned query is stopped."""
        return self._start(processingTime=every)

    def _start(self, **trigger_options: object) -> StreamingQuery:
        with default_settings(self.spark, self.settings):
            return self.writer.trigger(**trigger_options).start()


def build_append_sink(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    partition_by: Sequence[str] = (),
) -> StreamingTable:
    """Build a Parquet append sink. Its metadata log hides uncommitted files from readers."""
    writer = (
        _build_stream_writer(workspace, name, stream_df)
        .format("parquet")
        .option("path", workspace.path(name))
    )
    return StreamingTable(
        workspace.spark,
        writer.partitionBy(*partition_by),
        lambda: workspace.spark.read.schema(stream_df.schema).parquet(
            workspace.path(name)
        ),
    )


def build_upsert_sink(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    key_cols: Sequence[str],
    partition_expr: Column,
    transform_batch: Transform = lambda df: df,
) -> StreamingTable:
    """Build a sink that upserts a streaming aggregate's updated rows after ``transform_batch``.

    The rows hold running totals rather than increments, so replaying a batch is idempotent.
    """

    def upsert_batch(
        table: PartitionedTable, batch_df: DataFrame, n_batches: int
    ) -> None:
        table.upsert(
            _rebind_to_session(workspace.spark, batch_df), key_cols, progress=n_batches
        )

    return _build_foreach_batch_sink(
        workspace, name, partition_expr, stream_df, transform_batch, upsert_batch
    )


def build_increment_sink(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    key_cols: Sequence[str],
    partition_expr: Column,
    compute_increments: Transform,
) -> StreamingTable:
    """Build a sink that adds each batch's ``compute_increments`` output to the stored counts by key.

    The table tracks the number of committed batches, so a replayed batch is not double-counted.
    """

    def apply_increments(
        table: PartitionedTable, increments: DataFrame, n_batches: int
    ) -> None:
        # Replayed batches must still be evaluated so that their state store updates are committed.
        increments = materialize(increments, "increments")
        if (snapshot := table.current()) is None:
            table.create(increments, progress=n_batches)
        elif snapshot.progress < n_batches:
            totals = full_outer_totals(
                increments, table.read(table.partitions_of(increments)), key_cols
            )
            table.upsert(totals, key_cols, progress=n_batches)

    return _build_foreach_batch_sink(
        workspace, name, partition_expr, stream_df, compute_increments, apply_increments
    )


def _build_foreach_batch_sink(
    workspace: Workspace,
    name: str,
    partition_expr: Column,
    stream_df: DataFrame,
    transform_batch: Transform,
    write_batch: Callable[[PartitionedTable, DataFrame, int], None],
) -> StreamingTable:
    table = PartitionedTable(workspace.spark, workspace.path(name), partition_expr)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(workspace.spark):
            write_batch(table, transform_batch(batch_df), batch_id + 1)

    def read_table() -> DataFrame:
        if table.current() is None:
            return transform_batch(
                workspace.spark.createDataFrame([], stream_df.schema)
            )
        return table.read()

    writer = _build_stream_writer(workspace, name, stream_df).outputMode("update")
    return StreamingTable(
        workspace.spark, writer.foreachBatch(process_batch), read_table
    )


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to ``spark`` using a union, which runs in its left input's session.

    A stateful stream runs in its own session with adaptive query execution disabled. That ignores
    the table's rebalance hint, so each state partition would write a file to each table partition.
    """
    return (
        spark.range(0).select().limit(0).unionByName(batch_df, allowMissingColumns=True)
    )


def _build_stream_writer(
    workspace: Workspace, name: str, stream_df: DataFrame
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", workspace.path(f"_checkpoints/{name}")
    )
