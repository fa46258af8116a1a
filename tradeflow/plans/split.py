"""Queries that allocate higher-taxon flows to species and expose each intermediate step."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tradeflow.columns import NAME, RANK, ROUTE_COLUMNS, TONNES
from tradeflow.jobs import corrections, stages
from tradeflow.operators import (
    annual,
    ledger,
    leftovers,
    raking,
    species_split,
    spelling,
    taxonomy,
)
from tradeflow.operators.extract import study_extract
from tradeflow.operators.revisions import diff_resolved_flows
from tradeflow.operators.split_steps import compare_rank_lists, open_ledger
from tradeflow.plans.inputs import Study, open_workspace
from tradeflow.study import RANK_LISTS


def normalize_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the species checklist so that its names match the trade data."""
    return Study(spark, folder).checklist()


def prepare_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ledger's opening balances: landings per country and species, with higher taxa."""
    study = Study(spark, folder)
    return ledger.opening_balances(study.landing_lines(), study.checklist())


def average_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean annual tonnage per route and taxon for 2012-2019, excluding negligible flows."""
    return Study(spark, folder).mean_flows()


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each country's mean flows against its landings before allocation."""
    study = Study(spark, folder)
    return ledger.reconcile_totals(study.mean_flows(), study.landing_lines())


def split_by_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Label each mean flow with every taxonomic rank that its reported name matches."""
    study = Study(spark, folder)
    flows_by_rank_df = taxonomy.split_by_rank(study.mean_flows(), study.checklist())
    return flows_by_rank_df.select(*ROUTE_COLUMNS, NAME, RANK, TONNES)


def reporting_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the taxonomic resolution of reported catch by country and year."""
    study = Study(spark, folder)
    return taxonomy.reporting_resolution(study.extract(), study.checklist())


def unmatched_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find names missing from the checklist, with their tonnage and a suggested species match."""
    study = Study(spark, folder)
    return spelling.unmatched_names(
        study.mean_flows(), study.landing_lines(), study.checklist()
    )


def ledger_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Return remaining landings per country and species after subtracting each rank's flows."""
    return Study(spark, folder).ledger().balances()


def allocate_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate mean flows to species, keeping each row's reported name and proportion."""
    return Study(spark, folder).split().allocated()


def unallocated_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return higher-taxon flows whose source country has no remaining landings in that taxon."""
    return Study(spark, folder).split().unallocated()


def latent_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the landings that remain after allocation into domestic consumption flows."""
    return species_split.latent_flows(Study(spark, folder).ledger().closing_balances())


def allocation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return control totals: the ledger balance after each rank and the tonnage to allocate."""
    return Study(spark, folder).ledger().control_totals()


def allocation_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allocation's input and output tonnage per source country."""
    return Study(spark, folder).ledger().source_totals()


def allocation_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how the minimum flow and landings thresholds affect each country's allocation."""
    study = Study(spark, folder)
    return species_split.threshold_sensitivity(
        study.extract(), study["landings"], study.checklist()
    )


def resolve_annual_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Build a species-level time series by applying the period's proportions to annual flows."""
    study = Study(spark, folder)
    materialized_ledger = study.ledger().materialized()
    return annual.resolve_annual_flows(
        study.extract(), materialized_ledger, study.checklist()
    )


def reallocate_upward(spark: SparkSession, folder: str) -> DataFrame:
    """Assign unallocated flows to species via the nearest taxon where the country has landings."""
    study = Study(spark, folder)
    return leftovers.reallocate_upward(study.ledger().materialized(), study.checklist())


def learn_species_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Impute species for the higher-taxon flows of producers without landings.

    The species mix is learned from all other producers.
    """
    materialized_ledger = Study(spark, folder).ledger().materialized()
    return leftovers.apply_species_mix(
        materialized_ledger,
        leftovers.learn_species_mix(materialized_ledger.proportions()),
    )


def species_mix_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the learned species mix with leave-one-country-out cross-validation."""
    study = Study(spark, folder)
    proportions_df = study.ledger().materialized().proportions()
    return leftovers.species_mix_accuracy(proportions_df, study.checklist())


def rake_flows_to_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Rake the trade matrix to match each producer's landings, preserving consumer shares."""
    study = Study(spark, folder)
    return raking.rake_to_landings(study.mean_flows(), study.landing_lines())


def resolve_flows(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Run stages 1 and 3 and return species-level flows.

    Landings that remain after allocation are included as domestic consumption.
    """
    study = Study(spark, folder)
    workspace = open_workspace(spark, out)
    study.check("taxonomy", "landings")
    stages.write_extract(study, workspace)
    return stages.write_resolved(stages.read_extract(workspace), study, workspace)


def refresh_resolved_flows(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Merge revisions and refresh the stored species-level flows for affected producers only."""
    study = Study(spark, folder)
    workspace = open_workspace(spark, out)
    study.check("taxa", "taxonomy", "landings")
    corrections.merge_revisions(study, study["flow_revisions"], workspace)
    return corrections.refresh_resolved(study, workspace)


def replay_revision_batches(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Replay revisions in monthly batches and log per-producer metrics after each batch."""
    return corrections.replay_revisions(
        Study(spark, folder), open_workspace(spark, out)
    )


def resolved_release_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare allocated and latent tonnage per producer and species before and after revisions."""
    study = Study(spark, folder)
    revisions_df = study_extract(study["flow_revisions"], study["taxa"])
    return diff_resolved_flows(
        study.extract(), revisions_df, study["landings"], study.checklist()
    )


def resolve_with_ranks(
    spark: SparkSession,
    folder: str,
    rank_lists: Mapping[str, Sequence[str]] = RANK_LISTS,
) -> DataFrame:
    """Compare tonnage per taxon across rank lists, e.g. stopping at family or adding superorder."""
    study = Study(spark, folder)
    opening_ledger = open_ledger(study.landing_lines(), study.checklist())
    return compare_rank_lists(
        study.mean_flows(), opening_ledger, study.checklist(), rank_lists
    )
