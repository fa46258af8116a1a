"""Queries on species-level flows: rankings, markets and extinction risk.

Each query requests only the route columns it needs, so flows are aggregated before the species
allocation expands them to one row per species.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradeflow.columns import CHANNEL, CONSUMER, SOURCE, TONNES
from tradeflow.jobs import reporting, stages, workflow
from tradeflow.jobs.run_settings import RunSettings
from tradeflow.operators import annual, clustering, networks, risk, risk_model
from tradeflow.plans.inputs import Study, open_workspace
from tradeflow.plans.split import resolve_flows
from tradeflow.reports import species
from tradeflow.study import EARLY_ADOPTION_WINDOWS, SPLIT_PERIOD, EditionWindow, Period

_WITHOUT_EXPORTER = (SOURCE, CONSUMER, CHANNEL)


def league_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top species, producers, consumers and exporters by tonnage."""
    study = Study(spark, folder)
    return species.league_tables(study.split().resolved(), study.extract())


def resolved_case_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top 20 species and consumers per case study, and the top silky shark producers."""
    study = Study(spark, folder)
    resolved_df = study.split().resolved(_WITHOUT_EXPORTER)
    return species.case_rankings(resolved_df, study["taxa"], study.checklist())


def resolved_case_links(spark: SparkSession, folder: str) -> DataFrame:
    """Build the links of each case study's flow diagram, from species to producer to consumer."""
    study = Study(spark, folder)
    resolved_df = study.split().resolved(_WITHOUT_EXPORTER)
    return species.case_links(resolved_df, study["taxa"], study.checklist())


def connected_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of each species' trade network.

    Each component is a group of countries that a trade measure would have to cover jointly.
    """
    return networks.connected_markets(
        Study(spark, folder).split().resolved(_WITHOUT_EXPORTER)
    )


def cluster_producers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster producers by the family composition of their catch, to find comparable fisheries."""
    study = Study(spark, folder)
    return clustering.cluster_producers(
        study.split().resolved([SOURCE]), study.checklist()
    )


def score_status(spark: SparkSession, folder: str) -> DataFrame:
    """Map each species' extinction-risk category to a score from 0 to 4."""
    return Study(spark, folder).scores()


def predict_missing_status(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a risk score for every checklist species from related species and its landings."""
    study = Study(spark, folder)
    return risk_model.predict_scores(
        study.checklist(), study.scores(), study.landing_lines()
    )


def species_without_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return consumed species that have no risk score, with their total tonnage."""
    study = Study(spark, folder)
    return risk.species_without_score(study.split().resolved([SOURCE]), study.scores())


def risk_index_producer(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tonnage-weighted extinction risk of fish-and-chips species per producer."""
    study = Study(spark, folder)
    resolved_df = study.split().resolved([SOURCE])
    assessed_df = species.get_assessed_fish_and_chips_flows(
        resolved_df, study["taxa"], study.scores()
    )
    index_df = risk.risk_index(assessed_df, [SOURCE])
    return index_df.toDF(SOURCE, "rl_producer_score", "production_live_t")


def risk_index_consumer(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tonnage-weighted extinction risk of fish-and-chips species per consumer."""
    study = Study(spark, folder)
    resolved_df = study.split().resolved([SOURCE, CONSUMER])
    assessed_df = species.get_assessed_fish_and_chips_flows(
        resolved_df, study["taxa"], study.scores()
    )
    return risk.risk_index(assessed_df, [CONSUMER]).toDF(
        CONSUMER, "rl_consumer_score", TONNES
    )


def risk_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each country's producer and consumer risk indices."""
    study = Study(spark, folder)
    resolved_df = study.split().resolved([SOURCE, CONSUMER])
    return species.risk_comparison(resolved_df, study["taxa"], study.scores())


def risk_index_all_species(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each country's risk indices over all scored species, and its unscored tonnage."""
    study = Study(spark, folder)
    return risk.all_species_index(
        study.split().resolved([SOURCE, CONSUMER]), study.scores()
    )


def hidden_threatened_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate threatened-species tonnage in each country's imports reported above species rank."""
    study = Study(spark, folder)
    return risk.hidden_threatened_trade(
        study.split().allocated(_WITHOUT_EXPORTER), study.scores()
    )


def risk_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the top 20 consumers and producers of assessed species by risk category."""
    study = Study(spark, folder)
    return species.risk_breakdown(
        study.split().resolved([SOURCE, CONSUMER]), study.scores()
    )


def risk_flow_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Build paths from risk category to producer to consumer, for all flows and traded flows."""
    study = Study(spark, folder)
    return species.risk_flow_paths(
        study.split().resolved(_WITHOUT_EXPORTER), study.scores()
    )


def annual_risk_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the consumer risk index per country and year, over all scored species."""
    study = Study(spark, folder)
    materialized_ledger = study.ledger().materialized()
    return annual.annual_risk_index(
        study.extract(), materialized_ledger, study.checklist(), study.scores()
    )


def retained_exported(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run stages 1, 3 and 4 and return the retained and exported tonnage per species."""
    workspace = open_workspace(spark, out)
    resolve_flows(spark, folder, workspace.folder)
    return stages.write_species_table(stages.read_resolved(workspace), workspace)


def resolved_report(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run stages 1 and 3, write all species report tables, and return their row counts."""
    study = Study(spark, folder)
    workspace = open_workspace(spark, out)
    taxonomy_df = study["taxonomy"]
    risk_status_df = study["risk_status"]
    resolve_flows(spark, folder, workspace.folder)
    resolved_df = stages.read_resolved(workspace)
    extract_df = stages.read_extract(workspace)
    taxa_df = stages.read_taxa(workspace)
    return reporting.write_resolved_report(
        resolved_df, extract_df, taxa_df, taxonomy_df, risk_status_df, workspace
    )


def run_all_stages(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run or resume the four stages and return the row count and tonnage of each output."""
    workspace = open_workspace(spark, out)
    return workflow.run_stages(Study(spark, folder), workspace, settings=RunSettings())


def run_custom_study(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    windows: Sequence[EditionWindow] = EARLY_ADOPTION_WINDOWS,
    summary_years: Period = SPLIT_PERIOD,
) -> DataFrame:
    """Run or resume the stages with custom edition windows and summary years.

    Return one summary row per source country.
    """
    workspace = open_workspace(spark, out)
    settings = RunSettings(tuple(windows), summary_years)
    workflow.run_stages(Study(spark, folder), workspace, settings=settings)
    return workflow.source_overview(workspace)
