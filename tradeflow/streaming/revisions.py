"""Streaming tables built from a revision feed with late, duplicate and out-of-order records.

Duplicates and older revisions can arrive at any time, so state is never evicted. Unbounded state
outgrows the heap, so these streams use RocksDB unless the session configures its own state store.
"""

from __future__ import annotations

import datetime
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, current_timestamp, unix_micros

from tradeflow.columns import EDITION, LABEL_COLUMNS, YEAR
from tradeflow.functions.years import utc_date
from tradeflow.operators.revisions import is_delete, latest_revisions
from tradeflow.sources.partitioned import partition_by_values
from tradeflow.sources.published import Workspace
from tradeflow.streaming.sinks import (
    StreamingTable,
    build_increment_sink,
    build_upsert_sink,
)

_MICROSECOND = datetime.timedelta(microseconds=1)
_DAY = datetime.timedelta(days=1)

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def live_latest_revisions(revisions: DataFrame, workspace: Workspace) -> StreamingTable:
    """Upsert the latest revision of each revised flow."""
    latest = latest_revisions(revisions)
    partition_expr = partition_by_values(EDITION, YEAR)
    sink = build_upsert_sink(
        workspace, "live_latest_revisions", latest, LABEL_COLUMNS, partition_expr
    )
    return replace(sink, settings=_ROCKSDB_STATE_SETTINGS)


def live_revision_activity(
    revisions: DataFrame,
    workspace: Workspace,
    late_threshold: datetime.timedelta = _DAY,
) -> StreamingTable:
    """Count distinct revisions, deletes and late arrivals per UTC revision date and edition.

    Deduplication uses an aggregation, which combines duplicates before the shuffle;
    ``dropDuplicates`` would send all duplicates of a revision to one task. A revision counts as new
    only in the micro-batch where its first-seen and last-seen batch timestamps are equal.
    """
    key_cols = ["revised_day", EDITION]
    revised_micros = unix_micros("revised_at")
    received_micros = unix_micros("received_at")
    deduplicated = (
        revisions.withColumn("batch_time", current_timestamp())
        .groupBy(
            "revision_id",
            utc_date("revised_at").alias("revised_day"),
            EDITION,
            is_delete().alias("is_delete"),
            (received_micros - revised_micros > late_threshold // _MICROSECOND).alias(
                "is_late"
            ),
        )
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def count_new_revisions(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.where("is_new")
            .groupBy(*key_cols)
            .agg(
                count("*").alias("n_revisions"),
                count_if("is_delete").alias("n_deletes"),
                count_if("is_late").alias("n_late"),
            )
        )

    sink = build_increment_sink(
        workspace,
        "live_revision_activity",
        deduplicated,
        key_cols,
        partition_by_values(EDITION),
        count_new_revisions,
    )
    return replace(sink, settings=_ROCKSDB_STATE_SETTINGS)
