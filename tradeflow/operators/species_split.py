"""Disaggregate flows reported under higher taxa into species, using the ledger's proportions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    when,
)

from tradeflow.columns import (
    CHANNEL,
    CONSUMER,
    EXPORTER,
    NAME,
    PROVENANCE,
    RANK,
    REPORTED_NAME,
    ROUTE_COLUMNS,
    SOURCE,
    TONNES,
)
from tradeflow.functions.channels import DOMESTIC
from tradeflow.operators.joins import salted_join, join_lookup
from tradeflow.operators.ledger import Ledger, average_flows, landing_lines
from tradeflow.runtime.scratch import materialize
from tradeflow.study import DEFAULT_SPLIT, Period, SplitSettings

# Provenance of a resolved row: a reported flow, or landings that no flow accounts for.
DISAGGREGATED = "disaggregated"
LATENT = "added from latent landings"


@dataclass(frozen=True)
class SpeciesSplit:
    """Mean flows and their settled ledger, materialized once and shared by all outputs."""

    mean_flows: DataFrame
    ledger: Ledger

    @classmethod
    def run(
        cls,
        flows: DataFrame,
        landings: DataFrame,
        checklist: DataFrame,
        settings: SplitSettings = DEFAULT_SPLIT,
        sources: DataFrame | None = None,
    ) -> SpeciesSplit:
        """Average the flows and settle the ledger, in a single scan of each input.

        Sources are independent, so the run can be restricted to a one-column ``sources`` table.
        """
        if sources is not None:
            flows = join_lookup(flows, sources.toDF(SOURCE), [SOURCE], "left_semi")
            landings = join_lookup(
                landings, sources.toDF("country"), ["country"], "left_semi"
            )
        mean_flows = average_flows(flows, settings.period, settings.min_flow_t)
        mean_flows = materialize(mean_flows, "mean-flows")
        lines = landing_lines(landings, settings.min_landings_t)
        ledger = Ledger.settle(mean_flows, lines, checklist, ranks=settings.ranks)
        return cls(mean_flows, ledger.materialized())

    def allocated(self, route_columns: Sequence[str] = ROUTE_COLUMNS) -> DataFrame:
        """Return one row per flow and species, with its reported name, rank and proportion.

        ``route_columns`` may be a subset, as long as it includes the source. Flows are then
        aggregated before they are split, which gives the same totals from fewer rows.
        """
        flows = self.mean_flows.withColumnRenamed(NAME, REPORTED_NAME)
        if set(route_columns) != set(ROUTE_COLUMNS):
            flows = flows.groupBy(*route_columns, REPORTED_NAME).agg(
                F.sum(TONNES).alias(TONNES)
            )
        proportions = self.ledger.proportions()
        joined = salted_join(
            flows, proportions, [SOURCE, REPORTED_NAME], [*route_columns, REPORTED_NAME]
        )
        tonnes = (col(TONNES) * col("prop")).alias(TONNES)
        return joined.select(*route_columns, REPORTED_NAME, RANK, NAME, "prop", tonnes)

    def unallocated(self) -> DataFrame:
        """Return the higher-taxon flows whose source had no remaining landings in that taxon."""
        unallocated_taxa = self.ledger.unserved().drop(TONNES)
        flows = join_lookup(self.mean_flows, unallocated_taxa, [SOURCE, NAME])
        return flows.select(*ROUTE_COLUMNS, NAME, RANK, TONNES)

    def resolved(self, route_columns: Sequence[str] = ROUTE_COLUMNS) -> DataFrame:
        """Union the allocated and latent flows without merging rows; see :meth:`allocated`."""
        columns = [*route_columns, NAME, TONNES, PROVENANCE]
        allocated = self.allocated(route_columns).withColumn(
            PROVENANCE, lit(DISAGGREGATED)
        )
        latent = latent_flows(self.ledger.closing_balances())
        return allocated.select(*columns).union(latent.select(*columns))


def latent_flows(balances: DataFrame) -> DataFrame:
    """Convert landings that no flow accounts for into flows, assuming domestic consumption."""
    return balances.select(
        SOURCE,
        lit(None).cast("string").alias(EXPORTER),
        col(SOURCE).alias(CONSUMER),
        lit(DOMESTIC).alias(CHANNEL),
        NAME,
        TONNES,
        lit(LATENT).alias(PROVENANCE),
    )


def threshold_sensitivity(
    flows: DataFrame,
    landings: DataFrame,
    checklist: DataFrame,
    flow_thresholds: Sequence[float] = (0.1, 1.0, 10.0),
    landings_thresholds: Sequence[float] = (0.1, 1.0),
    period: Period = DEFAULT_SPLIT.period,
) -> DataFrame:
    """Return each source's allocated, unallocated and latent tonnes for every pair of thresholds.

    Both inputs are scanned once. Only their totals per source and name are replicated per scenario.
    """
    mean_flows = average_flows(flows, period, min(flow_thresholds))
    lines = landing_lines(landings, min(landings_thresholds))
    flow_totals = _totals_per_threshold(
        mean_flows, TONNES, flow_thresholds, "flow_limit"
    )
    landings_totals = _totals_per_threshold(
        lines, "landings", landings_thresholds, "landings_limit"
    )
    ledger = Ledger.settle(
        flow_totals.withColumn(
            "landings_limit", explode(lit(list(range(len(landings_thresholds)))))
        ),
        landings_totals.withColumn(
            "flow_limit", explode(lit(list(range(len(flow_thresholds)))))
        ),
        checklist,
        by=["flow_limit", "landings_limit"],
    )
    return ledger.source_totals().select(
        get(lit(list(flow_thresholds)), "flow_limit").alias("min_flow_t"),
        get(lit(list(landings_thresholds)), "landings_limit").alias("min_landings_t"),
        SOURCE,
        "allocated_t",
        "unallocated_t",
        "latent_t",
    )


def _totals_per_threshold(
    df: DataFrame, value_column: str, thresholds: Sequence[float], index_column: str
) -> DataFrame:
    """Sum the values at or above each threshold per source and name, omitting empty groups.

    Thresholds are identified by their list index, stored in ``index_column``. With a double as the
    partition key, every window in the ledger would trigger another shuffle.
    """
    sums = (
        F.sum(when(col(value_column) >= threshold, col(value_column)))
        for threshold in thresholds
    )
    totals = df.groupBy(SOURCE, NAME).agg(array(*sums).alias("sums"))
    per_threshold = totals.select(
        SOURCE, NAME, posexplode("sums").alias(index_column, value_column)
    )
    return per_threshold.where(isnotnull(value_column))
