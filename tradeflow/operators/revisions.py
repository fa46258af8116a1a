"""Upserts and deletes for a release. Each applies to all flows matching its nine label columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnotnull, struct, xxhash64

from tradeflow.columns import (
    LABEL_COLUMNS,
    NAME,
    PROVENANCE,
    QUANTITY_COLUMNS,
    SOURCE,
    TONNES,
    YEAR,
)
from tradeflow.functions.aggregates import total
from tradeflow.functions.years import in_period
from tradeflow.operators.joins import drop_rare_keys, join_lookup, full_outer_totals
from tradeflow.operators.species_split import SpeciesSplit
from tradeflow.runtime.scratch import materialize
from tradeflow.runtime.sizing import is_small, materialize_if_large
from tradeflow.study import DEFAULT_SPLIT, SplitSettings

DELETE = "delete"

# The non-key columns of a revision. The first two determine which revision is the latest.
_REVISION_COLUMNS = ("revised_at", "revision_id", "change_type", *QUANTITY_COLUMNS)

# Relative tolerance: smaller changes in tonnes are treated as rounding error.
_MIN_CHANGE = 1e-6


def is_delete() -> Column:
    """Return whether the row is a delete revision. False for rows that are not revisions."""
    return col("change_type").eqNullSafe(DELETE)


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each flow in a table or stream, regardless of arrival order.

    Deletes are kept as tombstones so that an older revision cannot restore the flow.
    """
    # max() on a struct uses sort-based aggregation; a leading hash of the key speeds up the sort.
    return (
        revisions.groupBy(xxhash64(*LABEL_COLUMNS), *LABEL_COLUMNS)
        .agg(F.max(struct(*_REVISION_COLUMNS)).alias("winner"))
        .select(*LABEL_COLUMNS, "winner.*")
        .select(
            *LABEL_COLUMNS,
            "revision_id",
            "revised_at",
            "change_type",
            *QUANTITY_COLUMNS,
        )
    )


def overlay_revisions(flows: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the latest revisions into the flows, keeping deletes as tombstones."""
    latest = materialize_if_large(latest_revisions(revisions), LABEL_COLUMNS)
    return drop_rare_keys(flows, latest, LABEL_COLUMNS).unionByName(
        latest, allowMissingColumns=True
    )


def overlay_to_snapshot(overlay: DataFrame) -> DataFrame:
    """Convert an overlay to a flow table by dropping tombstones and revision metadata."""
    return overlay.where(~is_delete()).select(*LABEL_COLUMNS, *QUANTITY_COLUMNS)


def apply_revisions(flows: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return a snapshot of the flows with the revisions applied."""
    return overlay_to_snapshot(overlay_revisions(flows, revisions))


def summarize_revision_changes(flows: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count added, restated and removed flows per year and source, with their old and new tonnes.

    Flows are summed per key before the shuffle, and prefiltered when that needs no shuffle.
    """
    latest = latest_revisions(revisions).select(*LABEL_COLUMNS, "change_type", TONNES)
    latest = materialize(latest, "latest-revisions")
    if is_small(latest):
        flows = join_lookup(flows, latest, LABEL_COLUMNS, "left_semi")
    old_totals = flows.groupBy(*LABEL_COLUMNS).agg(total(TONNES).alias("old_t"))
    existed = isnotnull("old_t")
    removed = is_delete()
    return (
        join_lookup(latest, old_totals, LABEL_COLUMNS, "left")
        .groupBy(YEAR, SOURCE)
        .agg(
            count_if(~existed & ~removed).alias("n_added"),
            count_if(existed & ~removed).alias("n_restated"),
            count_if(existed & removed).alias("n_removed"),
            total("old_t").alias("old_t"),
            total(TONNES, ~removed).alias("new_t"),
        )
    )


def diff_resolved_flows(
    flows: DataFrame,
    revisions: DataFrame,
    landings: DataFrame,
    checklist: DataFrame,
    settings: SplitSettings = DEFAULT_SPLIT,
) -> DataFrame:
    """Return old and new resolved tonnes for each source, species and provenance that changed.

    The species split runs only for sources with revisions, since no other source can change.
    """
    flows, revisions = (
        df.where(in_period(settings.period)) for df in (flows, revisions)
    )
    revised_sources = materialize(
        revisions.select(SOURCE).distinct(), "touched-sources"
    )

    def resolve_flows(df: DataFrame, tonnes_alias: str) -> DataFrame:
        split = SpeciesSplit.run(
            df, landings, checklist, settings, sources=revised_sources
        )
        return split.resolved([SOURCE]).withColumnRenamed(TONNES, tonnes_alias)

    old = resolve_flows(flows, "old_t")
    new = resolve_flows(apply_revisions(flows, revisions), "new_t")
    return (
        full_outer_totals(old, new, [SOURCE, NAME, PROVENANCE])
        .fillna(0.0)
        .withColumn("change_t", col("new_t") - col("old_t"))
        .where(F.abs("change_t") > _MIN_CHANGE * greatest("old_t", "new_t"))
    )
