"""Streaming queries that process all available input and return the current result.

When rerun with the same ``out`` folder, each query resumes from its checkpoint and reads only
new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.plans.inputs import Study, open_workspace
from tradeflow.streaming import deliveries, flows, revisions


def stream_extract_flows(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Append to the shark and ray extract as release files arrive."""
    study = Study(spark, folder)
    workspace = open_workspace(spark, out)
    return flows.live_extract(
        study.stream("flows"), study["taxa"], workspace
    ).catch_up()


def stream_export_shares(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Update each country's annual export share as release files arrive."""
    study = Study(spark, folder)
    workspace = open_workspace(spark, out)
    return flows.live_export_shares(
        study.stream("flows"), study["taxa"], workspace
    ).catch_up()


def stream_ledger_drawdown(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Debit species-level flows from each country's landings and flag overdrawn species."""
    study = Study(spark, folder)
    workspace = open_workspace(spark, out)
    static_tables = study["taxa"], study.checklist(), study["landings"]
    return flows.live_drawdown(
        study.stream("flows"), *static_tables, workspace
    ).catch_up()


def stream_csv_deliveries(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Ingest CSV files as they arrive and return an ingestion summary per file."""
    study = Study(spark, folder)
    workspace = open_workspace(spark, out)
    deliveries.live_deliveries(study.stream("flow_csv_lines"), workspace).catch_up()
    return deliveries.live_receipts(workspace).catch_up()


def stream_latest_revisions(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Maintain the latest revision of each flow."""
    revision_stream = Study(spark, folder).stream("flow_revisions")
    return revisions.live_latest_revisions(
        revision_stream, open_workspace(spark, out)
    ).catch_up()


def stream_revision_activity(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Count total and late-arriving revisions per day and HS version."""
    revision_stream = Study(spark, folder).stream("flow_revisions")
    return revisions.live_revision_activity(
        revision_stream, open_workspace(spark, out)
    ).catch_up()
