"""Queries that profile, load, extract and revise a data release.

Queries that write tables take an ``out`` folder, which defaults to a temporary directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.columns import SOURCE, TONNES
from tradeflow.jobs import corrections, loading, stages
from tradeflow.operators import (
    cohorts,
    deliveries,
    quality,
    revisions,
    sampling,
    sketches,
)
from tradeflow.operators.extract import edition_coverage, study_extract
from tradeflow.plans.inputs import Study, open_workspace
from tradeflow.reports import case_studies
from tradeflow.sources.published import CSV


def profile_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type and null count of each column in the flow table."""
    return quality.profile_table(Study(spark, folder).stored("flows"))


def validate_flows(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Quarantine flows that fail validation and count the violations per rule."""
    return loading.validate_release(Study(spark, folder), open_workspace(spark, out))


def repeated_reference_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate join keys in the lookup tables, which would inflate tonnage in a join."""
    study = Study(spark, folder)
    return quality.find_duplicate_lookup_names(
        study["taxa"], study["taxonomy"], study["risk_status"]
    )


def approx_flow_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate flow size quantiles per edition and channel, to help set a minimum flow size."""
    return sketches.size_quantiles(Study(spark, folder)["flows"])


def approx_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct route and taxon counts per edition and year, to size later aggregations."""
    return sketches.route_counts(Study(spark, folder)["flows"])


def approx_heavy_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Find routes that account for at least 0.1% of an edition's international trade."""
    return sketches.heavy_routes(Study(spark, folder)["flows"])


def load_flow_csv(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load raw CSV lines into a typed table, quarantining malformed lines."""
    lines_df = Study(spark, folder)["flow_csv_lines"]
    return loading.load_deliveries(lines_df, open_workspace(spark, out))


def rejected_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return malformed CSV lines with their rejection reasons, so the provider can fix them."""
    lines_df = Study(spark, folder)["flow_csv_lines"]
    return deliveries.rejected_lines(deliveries.validate_lines(lines_df))


def taxa_csv_round_trip(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the taxa table as plain CSV and read it back, treating the string "NA" as null."""
    taxa_df = Study(spark, folder)["taxa"].replace("NA", None)
    return open_workspace(spark, out).publish("plain_taxa", taxa_df, CSV)


def save_spliced_series(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Save the four-edition series of all taxa as Parquet, and reload it."""
    return loading.write_spliced_series(
        Study(spark, folder), open_workspace(spark, out)
    )


def extract_flows(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Extract the shark and ray food flows from a release and write them as CSV."""
    return stages.write_extract(Study(spark, folder), open_workspace(spark, out))


def splice_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare yearly tonnage across customs editions and flag the edition used in the series."""
    study = Study(spark, folder)
    return edition_coverage(study["flows"], cohorts.sharks_and_rays(study["taxa"]))


def taxon_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the taxa in the six cohorts that define the study group and its case studies."""
    study = Study(spark, folder)
    return case_studies.get_cohort_members(study["taxa"], study.checklist())


def cohort_production(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reported production of sharks and rays."""
    study = Study(spark, folder)
    return cohorts.cohort_rows(
        study["production"], cohorts.sharks_and_rays(study["taxa"])
    )


def case_study_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extracted flows for each of the three case studies."""
    study = Study(spark, folder)
    return case_studies.get_case_study_flows(study.extract(), study["taxa"])


def production_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile shark and ray production against food flows by source country and year."""
    extract_df = Study(spark, folder).extract()
    return quality.reconcile_production(cohort_production(spark, folder), extract_df)


def weighted_flow_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample about 200 flows per producer, weighted by tonnage, for estimating producer totals."""
    return sampling.weighted_sample(
        Study(spark, folder).extract(), TONNES, strata=[SOURCE]
    )


def merge_flow_revisions(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Merge post-release revisions (upserts and deletes) into the stored flow table."""
    study = Study(spark, folder)
    workspace = open_workspace(spark, out)
    return corrections.merge_revisions(study, study["flow_revisions"], workspace)


def release_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how the revisions change the extract, by year and producer."""
    study = Study(spark, folder)
    revisions_df = study_extract(study["flow_revisions"], study["taxa"])
    return revisions.summarize_revision_changes(study.extract(), revisions_df)
