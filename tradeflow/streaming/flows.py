"""Streaming tables updated incrementally as release files arrive.

Flows are accepted however late they arrive, so there are no watermarks. State remains small because
it holds only one sum per source and year, or per source and species.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tradeflow.columns import NAME, SOURCE, TONNES, YEAR
from tradeflow.functions.aggregates import total
from tradeflow.functions.years import in_period
from tradeflow.operators.cohorts import cohort_rows
from tradeflow.operators.extract import study_extract
from tradeflow.operators.joins import join_lookup
from tradeflow.operators.ledger import landing_lines
from tradeflow.operators.shares import CATCH, EXPORTS, yearly_exports
from tradeflow.runtime.sizing import materialize_if_large
from tradeflow.sources.partitioned import partition_by_hash, partition_by_values
from tradeflow.sources.published import Workspace
from tradeflow.streaming.sinks import (
    StreamingTable,
    build_append_sink,
    build_upsert_sink,
)
from tradeflow.study import DEFAULT_SPLIT, SplitSettings

# Traded tonnes must exceed landings by more than this tolerance to be flagged as overdrawn.
_OVERDRAFT_TOLERANCE_T = 1e-6

_DRAWDOWN_PARTITIONS = 8


def live_extract(
    flows: DataFrame, taxa: DataFrame, workspace: Workspace
) -> StreamingTable:
    """Append the shark and ray flows from each new file to the study extract."""
    return build_append_sink(workspace, "live_extract", study_extract(flows, taxa))


def live_export_shares(
    flows: DataFrame, taxa: DataFrame, workspace: Workspace
) -> StreamingTable:
    """Upsert total tonnes, foreign tonnes and export share per source and year."""
    shares = yearly_exports(study_extract(flows, taxa)).select(
        YEAR,
        SOURCE,
        col(CATCH).alias("total_t"),
        col(EXPORTS).alias("foreign_t"),
        "share",
    )
    return build_upsert_sink(
        workspace,
        "live_export_shares",
        shares,
        [YEAR, SOURCE],
        partition_by_values(YEAR),
    )


def live_drawdown(
    flows: DataFrame,
    taxa: DataFrame,
    checklist: DataFrame,
    landings: DataFrame,
    workspace: Workspace,
    settings: SplitSettings = DEFAULT_SPLIT,
) -> StreamingTable:
    """Upsert mean annual traded tonnes per source and species, flagging values above landings."""
    key_cols = [SOURCE, NAME]
    landing_records = landing_lines(landings, settings.min_landings_t)
    landing_totals = materialize_if_large(
        landing_records.groupBy(*key_cols).agg(F.sum("landings").alias("landings_t"))
    )
    mean_annual_trade = (
        cohort_rows(study_extract(flows, taxa), checklist.select(NAME))
        .where(in_period(settings.period))
        .groupBy(*key_cols)
        .agg((total(TONNES) / settings.period.n_years).alias("debit_t"))
    )

    def flag_excess_trade(batch_df: DataFrame) -> DataFrame:
        return (
            join_lookup(batch_df, landing_totals, key_cols, "left")
            .fillna({"landings_t": 0.0})
            .withColumn(
                "overdrawn", col("debit_t") - col("landings_t") > _OVERDRAFT_TOLERANCE_T
            )
        )

    partition_expr = partition_by_hash(SOURCE, _DRAWDOWN_PARTITIONS)
    return build_upsert_sink(
        workspace,
        "live_drawdown",
        mean_annual_trade,
        key_cols,
        partition_expr,
        flag_excess_trade,
    )
