"""Jobs that publish all of a report's tables in one run."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from tradeflow.columns import EDITION, END_USE, LABEL_COLUMNS, QUANTITY_COLUMNS, TONNES
from tradeflow.jobs.publishing import publish_concurrently
from tradeflow.operators import shares
from tradeflow.operators.risk import score_status
from tradeflow.operators.taxonomy import normalize_taxonomy
from tradeflow.reports import species, trade
from tradeflow.runtime.scratch import materialize
from tradeflow.sources.published import PARQUET, Workspace


def write_trade_report(
    extract: DataFrame,
    taxa: DataFrame,
    countries: DataFrame,
    out: Workspace,
    file_format: str = PARQUET,
) -> DataFrame:
    """Publish the exploratory tables under ``trade_report``; return the row count of each."""
    flows = materialize(_preaggregate_extract(extract), "report-flows")
    summary = shares.period_summary(flows)
    tables = {
        "country_profile": partial(trade.country_profile, flows),
        "export_share_ranking": partial(shares.share_ranking, flows, countries),
        "export_share_trends": partial(trade.export_share_trends, flows),
        "export_period_summary": summary,
        "export_totals_check": partial(shares.summary_totals, summary),
        "case_study_paths": partial(trade.case_study_paths, flows, taxa),
        "case_study_series": partial(trade.case_study_series, flows, taxa),
        "skate_series_by_channel": partial(trade.skate_series_by_channel, flows, taxa),
        "market_partner_series": partial(trade.market_partner_series, flows, taxa),
        "per_capita_ranking": partial(trade.per_capita_ranking, flows, taxa),
        "tope_partner_series": partial(trade.tope_partner_series, flows),
        "channel_series": partial(trade.channel_series, flows),
        "intermediary_series": partial(trade.intermediary_series, flows),
        "intermediary_ranking": partial(trade.intermediary_ranking, flows),
    }
    return _count_rows_by_table(
        publish_concurrently(out.section("trade_report"), tables, file_format)
    )


def write_resolved_report(
    resolved: DataFrame,
    extract: DataFrame,
    taxa: DataFrame,
    taxonomy: DataFrame,
    risk_status: DataFrame,
    out: Workspace,
    file_format: str = PARQUET,
) -> DataFrame:
    """Publish the species-level tables under ``resolved_report``; return the row count of each."""
    checklist = normalize_taxonomy(taxonomy)
    scores = score_status(risk_status)
    flows = materialize(resolved, "report-flows")
    tables = {
        "league_tables": partial(species.league_tables, flows, extract),
        "resolved_case_rankings": partial(
            species.case_rankings, flows, taxa, checklist
        ),
        "resolved_case_links": partial(species.case_links, flows, taxa, checklist),
        "retained_exported": partial(species.retained_exported, flows),
        "risk_comparison": partial(species.risk_comparison, flows, taxa, scores),
        "risk_breakdown": partial(species.risk_breakdown, flows, scores),
        "risk_flow_paths": partial(species.risk_flow_paths, flows, scores),
    }
    return _count_rows_by_table(
        publish_concurrently(out.section("resolved_report"), tables, file_format)
    )


def _preaggregate_extract(extract: DataFrame) -> DataFrame:
    """Pre-aggregate the extract into a shared input, so its CSV is parsed once for all tables.

    Rows with null tonnes are grouped separately, because their nulls must propagate to some totals.
    """
    keys = [column for column in LABEL_COLUMNS if column not in (EDITION, END_USE)]
    grouped = extract.groupBy(*keys, isnull(TONNES))
    return grouped.agg(*(F.sum(c).alias(c) for c in QUANTITY_COLUMNS)).select(
        *keys, *QUANTITY_COLUMNS
    )


def _count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of every table in a single aggregation, reporting 0 for empty tables."""
    tagged_dfs = (
        df.select(lit(name).alias("table_name")) for name, df in tables.items()
    )
    counts = (count_if(col("table_name") == name).alias(name) for name in tables)
    return (
        reduce(DataFrame.union, tagged_dfs)
        .agg(*counts)
        .unpivot([], None, "table_name", "n_rows")
    )
