"""Jobs that incrementally update stored tables with corrections issued after a release."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
)

from tradeflow.columns import (
    EDITION,
    LABEL_COLUMNS,
    NAME,
    PROVENANCE,
    ROUTE_COLUMNS,
    SOURCE,
    TONNES,
    YEAR,
)
from tradeflow.functions.aggregates import total
from tradeflow.functions.years import in_period, in_series, utc_date
from tradeflow.operators.extract import study_extract
from tradeflow.operators.joins import drop_rare_keys, keep_rare_keys
from tradeflow.operators.revisions import (
    latest_revisions,
    overlay_revisions,
    overlay_to_snapshot,
)
from tradeflow.operators.species_split import DISAGGREGATED, LATENT, SpeciesSplit
from tradeflow.operators.taxonomy import normalize_taxonomy
from tradeflow.runtime.scratch import materialize
from tradeflow.runtime.sizing import materialize_if_large
from tradeflow.sources.partitioned import (
    IDLE,
    PartitionedTable,
    Snapshot,
    partition_by_hash,
    partition_by_values,
)
from tradeflow.sources.published import Workspace
from tradeflow.sources.release import Release
from tradeflow.study import DEFAULT_SPLIT, EDITION_WINDOWS, Period, SplitSettings

MERGED_FLOWS = "merged_flows"
RESOLVED_PARTITIONS = 32

# The version of merged_flows that wrote a revised row; null for original release rows.
_MERGE_NO = "merge_no"
_MONTH = "batch_month"

# Flow columns required by the species split.
_SPLIT_COLUMNS = (YEAR, *ROUTE_COLUMNS, NAME, TONNES)


def merged_flows(out: Workspace) -> PartitionedTable:
    """Return the merged flow table, partitioned by edition and year, with deletes as tombstones."""
    return PartitionedTable(
        out.spark, out.path(MERGED_FLOWS), partition_by_values(EDITION, YEAR)
    )


def current_resolved(out: Workspace) -> PartitionedTable:
    """Return the table of resolved flows as of the last refresh."""
    partition_expr = partition_by_hash(SOURCE, RESOLVED_PARTITIONS)
    # The split repartitions the flows before expanding them, so no further shuffle is needed.
    return PartitionedTable(
        out.spark, out.path("current_resolved"), partition_expr, gather=False
    )


def merge_revisions(
    release: Release,
    revisions: DataFrame,
    out: Workspace,
    upcoming: DataFrame | None = None,
    announced: bool = False,
) -> DataFrame:
    """Upsert a batch of revisions into ``merged_flows`` and return the table's current flows.

    The first call writes the release along with the batch. Later calls rewrite only the affected
    edition and year partitions. The table tracks the revision behind each row, including deletes,
    so merges are idempotent and batches may arrive out of order.

    If the first call receives the ``upcoming`` revisions, flows that no revision matches go to the
    idle partition, which those batches never rewrite. This affects only the layout, not the rows.
    Set ``announced`` only for a batch included in ``upcoming``: its merge skips that partition.
    """
    table = merged_flows(out)
    stamp = release.stamp(["flows"])
    if (snapshot := _get_validated_snapshot(table, stamp)) is None:
        flows, idle_flows = release["flows"], None
        if upcoming is not None:
            revised_keys = revisions.select(*LABEL_COLUMNS).union(
                upcoming.select(*LABEL_COLUMNS)
            )
            revised_keys = materialize_if_large(revised_keys.distinct(), LABEL_COLUMNS)
            idle_flows = drop_rare_keys(flows, revised_keys, LABEL_COLUMNS)
            flows = keep_rare_keys(flows, revised_keys, LABEL_COLUMNS)
        merge_no = when(isnotnull("revision_id"), 1)
        merged = overlay_revisions(flows, revisions).withColumn(_MERGE_NO, merge_no)
        table.create(merged, stamp, resting=idle_flows)
    else:
        batch = materialize_if_large(latest_revisions(revisions), LABEL_COLUMNS)
        stored_revisions = table.read(table.partitions_of(batch)).where(
            isnotnull(_MERGE_NO)
        )
        matched = keep_rare_keys(
            stored_revisions.select(*batch.columns), batch, LABEL_COLUMNS
        )
        updates = latest_revisions(batch.union(matched))
        updates = updates.withColumn(_MERGE_NO, lit(snapshot.number + 1))
        table.upsert(updates, LABEL_COLUMNS, spares_resting=announced)
    return overlay_to_snapshot(table.read())


def refresh_resolved(
    release: Release, out: Workspace, settings: SplitSettings = DEFAULT_SPLIT
) -> DataFrame:
    """Incrementally refresh ``current_resolved`` from ``merged_flows`` and return its rows.

    The table is initialized from the uncorrected release and tracks the last merge applied to it.
    Source countries affected by any later merge are recomputed, however many merges are pending.
    The split treats each source independently, so all other rows are unchanged.
    """
    taxa = release["taxa"]
    landings = release["landings"]
    checklist = normalize_taxonomy(release["taxonomy"])

    def filter_to_scope(df: DataFrame) -> DataFrame:
        return study_extract(df, taxa).where(in_period(settings.period))

    table = current_resolved(out)
    merged = merged_flows(out)
    stamp = release.stamp(["flows", "taxa", "taxonomy", "landings"], settings)
    if _get_validated_snapshot(table, stamp) is None:
        initial_split = SpeciesSplit.run(
            filter_to_scope(release["flows"]), landings, checklist, settings
        )
        table.create(initial_split.resolved(), stamp)
    last_applied = table.current().progress
    merged_snapshot = _get_validated_snapshot(merged, release.stamp(["flows"]))
    if merged_snapshot is not None and merged_snapshot.number > last_applied:
        partitions = merged.partitions_of(_series_years(out.spark, settings.period))
        changed_partitions = [
            name
            for name in partitions
            if merged_snapshot.updated_in.get(name, 0) > last_applied
        ]
        pending = filter_to_scope(
            merged.read(changed_partitions).where(col(_MERGE_NO) > last_applied)
        )
        affected_sources = materialize_if_large(
            pending.select(SOURCE).distinct(), [SOURCE]
        )
        corrected = filter_to_scope(
            overlay_to_snapshot(merged.read(partitions))
        ).select(*_SPLIT_COLUMNS)
        if IDLE in merged_snapshot.slots:
            idle_flows = filter_to_scope(merged.read([IDLE])).select(*_SPLIT_COLUMNS)
            corrected = corrected.union(_resting_extract(table, idle_flows, stamp))
        updated_split = SpeciesSplit.run(
            corrected, landings, checklist, settings, sources=affected_sources
        )
        table.replace_keys(
            affected_sources, updated_split.resolved(), progress=merged_snapshot.number
        )
    return table.read()


def replay_revisions(
    release: Release, out: Workspace, settings: SplitSettings = DEFAULT_SPLIT
) -> DataFrame:
    """Merge and refresh in batches by UTC month received, oldest first; return ``revision_log``.

    The log records each source's stored flows and resolved tonnes after each month. Every step is
    idempotent and the log is written last, so a rerun resumes from the first unlogged month.
    """
    revisions = release["flow_revisions"]
    month = trunc(utc_date("received_at"), "month")
    log_table = PartitionedTable(
        out.spark, out.path("revision_log"), partition_by_values(_MONTH)
    )
    stamp = release.stamp(
        ["flows", "taxa", "taxonomy", "landings", "flow_revisions"], settings
    )
    merged = merged_flows(out)
    # An existing table may have been partitioned for a different set of revisions.
    announced = merged.current() is None
    if _get_validated_snapshot(log_table, stamp) is None:
        flows = merge_revisions(
            release, revisions.where(lit(False)), out, upcoming=revisions
        )
        if not _read_active_partitions(merged).where(isnotnull(_MERGE_NO)).isEmpty():
            raise ValueError(
                f"revisions were merged in {out.folder} before; use a new workspace"
            )
        metrics = _compute_source_metrics(
            _to_flow_counts(flows), refresh_resolved(release, out, settings), None
        )
        log_table.create(metrics.where(lit(False)), stamp)

    months = sorted(
        month_start for (month_start,) in revisions.select(month).distinct().collect()
    )
    if (n_logged := log_table.current().progress) == len(months):
        return log_table.read()
    idle_totals = materialize(
        _aggregate_flows_by_source(merged.read([IDLE])), "resting-tallies"
    )
    for index in range(n_logged, len(months)):
        merge_revisions(
            release, revisions.where(month == months[index]), out, announced=announced
        )
        flows = _to_flow_counts(overlay_to_snapshot(_read_active_partitions(merged)))
        if IDLE in merged.current().slots:
            flows = flows.unionByName(idle_totals)
        metrics = _compute_source_metrics(
            flows, refresh_resolved(release, out, settings), months[index]
        )
        log_table.upsert(metrics, [_MONTH], progress=index + 1)
    return log_table.read()


def _series_years(spark: SparkSession, period: Period) -> DataFrame:
    """Return the years in ``period``, each paired with the edition whose window covers it."""
    edition = explode(lit([window.edition for window in EDITION_WINDOWS])).alias(
        EDITION
    )
    years = spark.range(period.first, period.last + 1, numPartitions=1).toDF(YEAR)
    return years.select(YEAR, edition).where(in_series())


def _resting_extract(
    resolved: PartitionedTable, idle_flows: DataFrame, stamp: str
) -> DataFrame:
    """Return the idle flows needed by the split. They never change, so they are persisted once."""
    path = f"{resolved.folder}/_resting_extract"
    table = PartitionedTable(resolved.spark, path, lit(IDLE), gather=False)
    if _get_validated_snapshot(table, stamp) is None:
        table.create(idle_flows, stamp)
    return table.read()


def _read_active_partitions(table: PartitionedTable) -> DataFrame:
    return table.read(table.current().slots.keys() - {IDLE})


def _to_flow_counts(flows: DataFrame) -> DataFrame:
    return flows.select(SOURCE, lit(1).alias("n_flows"), TONNES)


def _aggregate_flows_by_source(flows: DataFrame) -> DataFrame:
    return flows.groupBy(SOURCE).agg(
        count("*").alias("n_flows"), total(TONNES).alias(TONNES)
    )


def _compute_source_metrics(
    flow_counts: DataFrame, resolved: DataFrame, month: datetime.date | None
) -> DataFrame:
    resolved = resolved.select(SOURCE, TONNES, PROVENANCE)
    combined = resolved.unionByName(flow_counts, allowMissingColumns=True)
    is_flow = isnull(PROVENANCE)
    return combined.groupBy(lit(month).cast("date").alias(_MONTH), SOURCE).agg(
        coalesce(F.sum("n_flows"), lit(0)).alias("n_flows"),
        total(TONNES, is_flow).alias("flow_t"),
        total(TONNES, col(PROVENANCE) == DISAGGREGATED).alias("disaggregated_t"),
        total(TONNES, col(PROVENANCE) == LATENT).alias("latent_t"),
    )


def _get_validated_snapshot(table: PartitionedTable, stamp: str) -> Snapshot | None:
    """Return the current snapshot, if any. Raise on a stamp mismatch to avoid mixing lineages."""
    snapshot = table.current()
    if snapshot is not None and snapshot.stamp != stamp:
        raise ValueError(
            f"{table.folder} comes from other inputs or settings; use a new workspace"
        )
    return snapshot
