"""Queries on the extract before disaggregation: export shares, trade partners and case studies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradeflow.columns import CONSUMER, NAME, SOURCE, TONNES, YEAR
from tradeflow.jobs import reporting, stages
from tradeflow.operators import dynamics, networks, shares
from tradeflow.operators.pivot import pivot_totals
from tradeflow.plans.inputs import Study, open_workspace
from tradeflow.reports import trade
from tradeflow.study import FOCAL_COUNTRIES


def export_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the domestic and foreign consumption shares of catch by country and year."""
    return shares.channel_shares(Study(spark, folder).extract())


def export_share_by_taxon(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the domestic and foreign consumption shares of catch by country, taxon and year."""
    return shares.channel_shares(Study(spark, folder).extract(), by=[NAME])


def export_share_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank countries in the lookup table by long-run export share, keeping their annual values."""
    study = Study(spark, folder)
    return shares.share_ranking(study.extract(), study["countries"])


def export_share_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual export shares for the focal countries and for tope sharks in every country."""
    return trade.export_share_trends(Study(spark, folder).extract())


def export_share_slopes(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the export share trend per country and taxon to find fisheries shifting to exports."""
    return shares.share_slopes(Study(spark, folder).extract())


def export_period_summary(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run stages 1 and 2; return each exporter's 2013-2023 mean export share, catch and exports."""
    workspace = open_workspace(spark, out)
    stages.write_extract(Study(spark, folder), workspace)
    return stages.write_export_summary(stages.read_extract(workspace), workspace)


def export_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compute grand totals of mean annual catch and exports to validate the export summary."""
    return shares.summary_totals(shares.period_summary(Study(spark, folder).extract()))


def export_landings_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return export share, catch and exported tonnes for each country and year with exports."""
    return shares.export_panel(Study(spark, folder).extract())


def country_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each focal country's annual export share and catch, with a smoothed fit of the two."""
    return trade.country_profile(Study(spark, folder).extract())


def share_curve_band(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a smoothed curve of export share against catch per country, with its 95% band."""
    return trade.compute_share_curve_band(Study(spark, folder).extract())


def country_supply_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retained, exported, imported and re-exported tonnes by country and year."""
    return shares.supply_balance(Study(spark, folder).extract())


def trade_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each country's centrality in the trade network by year."""
    return networks.trade_centrality(Study(spark, folder).extract())


def consumption_by_origin(
    spark: SparkSession, folder: str, sources: Sequence[str] = FOCAL_COUNTRIES
) -> DataFrame:
    """Pivot each country's annual consumption: one column per listed source, one for the rest."""
    pivot_cols = {source: f"from_{source.lower()}" for source in sources}
    return pivot_totals(
        Study(spark, folder).extract(), [YEAR, CONSUMER], SOURCE, pivot_cols, TONNES
    )


def supply_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year-over-year turnover and concentration of producers and taxa in each market."""
    return dynamics.supply_turnover(Study(spark, folder).extract())


def trade_route_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each trade route's runs of consecutive active years and the gaps between them."""
    return dynamics.route_spells(Study(spark, folder).extract())


def channel_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual global consumption by channel: domestic, direct import and re-export."""
    return trade.channel_series(Study(spark, folder).extract())


def intermediary_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual tonnes re-exported by the main intermediary countries."""
    return trade.intermediary_series(Study(spark, folder).extract())


def intermediary_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten re-exporting countries in 2023."""
    return trade.intermediary_ranking(Study(spark, folder).extract())


def tope_partner_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return tope shark destinations for its main producers and origins for its main market."""
    return trade.tope_partner_series(Study(spark, folder).extract())


def market_partner_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual suppliers, buyers and taxa for the key skate and fish-and-chips markets."""
    study = Study(spark, folder)
    return trade.market_partner_series(study.extract(), study["taxa"])


def all_partner_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual destinations for every producer and origins for every consumer."""
    return trade.compute_all_partner_series(Study(spark, folder).extract())


def case_study_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual tonnes by main producer and consumer for each case study."""
    study = Study(spark, folder)
    return trade.case_study_series(study.extract(), study["taxa"])


def skate_series_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual skate consumption by main consumer, faceted by channel."""
    study = Study(spark, folder)
    return trade.skate_series_by_channel(study.extract(), study["taxa"])


def case_study_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return recent trade paths from taxon through producer to consumer for each case study."""
    study = Study(spark, folder)
    return trade.case_study_paths(study.extract(), study["taxa"])


def per_capita_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten per capita consumers in 2023 for fish and chips and for silky shark."""
    study = Study(spark, folder)
    return trade.per_capita_ranking(study.extract(), study["taxa"])


def trade_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run stage 1, publish all trade report tables and return their row counts."""
    study = Study(spark, folder)
    workspace = open_workspace(spark, out)
    countries = study["countries"]
    stages.write_extract(study, workspace)
    extract = stages.read_extract(workspace)
    taxa = stages.read_taxa(workspace)
    return reporting.write_trade_report(extract, taxa, countries, workspace)
