"""Streaming ingestion of delivered CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeflow.columns import TONNES
from tradeflow.operators.deliveries import parse_lines, receipts, to_storage_format
from tradeflow.sources.partitioned import partition_by_hash
from tradeflow.sources.published import Workspace
from tradeflow.streaming.sinks import (
    StreamingTable,
    build_append_sink,
    build_upsert_sink,
)

_DELIVERIES_TABLE = "live_deliveries"
_RECEIPT_PARTITIONS = 16


def live_deliveries(lines: DataFrame, workspace: Workspace) -> StreamingTable:
    """Append parsed flows to ``outcome=accepted`` and quarantined lines to ``outcome=rejected``.

    Accepted, rejected and skipped lines share one commit, so every line is written exactly once.
    """
    return build_append_sink(
        workspace,
        _DELIVERIES_TABLE,
        to_storage_format(parse_lines(lines)),
        partition_by=["outcome"],
    )


def live_receipts(workspace: Workspace) -> StreamingTable:
    """Upsert one receipt per file, counting only lines committed by :func:`live_deliveries`."""
    schema = f"file_name string, {TONNES} double, outcome string"
    deliveries = workspace.spark.readStream.schema(schema).parquet(
        workspace.path(_DELIVERIES_TABLE)
    )
    partition_expr = partition_by_hash("file_name", _RECEIPT_PARTITIONS)
    return build_upsert_sink(
        workspace, "live_receipts", receipts(deliveries), ["file_name"], partition_expr
    )
