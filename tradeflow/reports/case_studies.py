"""The three case studies: skates, the sharks sold as fish and chips, and the silky shark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tradeflow.columns import CHANNEL, CUSTOMS_NAME, NAME, TONNES
from tradeflow.functions.aggregates import total
from tradeflow.functions.channels import collapsed_channel
from tradeflow.operators import cohorts
from tradeflow.operators.joins import add_membership_flag, join_lookup
from tradeflow.operators.views import View, stack_views
from tradeflow.study import SILKY_SHARK

SKATES = "skates"
SKATES_RESOLVED = "skates_resolved"
FISH_AND_CHIPS = "fish_and_chips"
SILKY = "silky"


def get_cohort_members(taxa: DataFrame, checklist: DataFrame) -> DataFrame:
    """Return the taxon names in the study group and in each case study cohort definition."""
    return cohorts.list_members(
        {
            "sharks_and_rays": cohorts.sharks_and_rays(taxa),
            "skates_by_order": cohorts.skates_by_order(taxa),
            SKATES: cohorts.skates_by_name(taxa),
            SKATES_RESOLVED: cohorts.skates_by_order(checklist),
            FISH_AND_CHIPS: cohorts.fish_and_chips(taxa),
            SILKY: cohorts.named_cohort(taxa.sparkSession, [SILKY_SHARK]),
        }
    )


def compute_cohort_totals(
    extract: DataFrame, taxa: DataFrame, checklist: DataFrame
) -> DataFrame:
    """Count matched names and sum non-null tonnes per cohort. ``SKATES`` joins on customs name."""
    matched_on = when(col("cohort") == SKATES, CUSTOMS_NAME).otherwise(NAME)
    members = get_cohort_members(taxa, checklist).withColumn("matched_on", matched_on)
    views = {column: View(**{NAME: column}) for column in (NAME, CUSTOMS_NAME)}
    by_name = stack_views(extract, "matched_on", views, [TONNES]).groupBy(
        "matched_on", NAME
    )
    matched_df = join_lookup(
        by_name.agg(total(TONNES).alias("tonnes")), members, ["matched_on", NAME]
    )
    by_cohort = matched_df.groupBy("cohort")
    return by_cohort.agg(count("*").alias("n_names"), F.sum("tonnes").alias("tonnes"))


def flag_reported_flows(extract: DataFrame, taxa: DataFrame) -> DataFrame:
    """Add a flag per case study. Before disaggregation, skates are matched by customs name."""
    skates = cohorts.skates_by_name(taxa)
    return add_membership_flag(
        _flag_sharks(extract, taxa), CUSTOMS_NAME, skates, SKATES
    )


def flag_resolved_flows(
    resolved: DataFrame, taxa: DataFrame, checklist: DataFrame
) -> DataFrame:
    """Add a flag per case study. After disaggregation, skates are matched by taxonomic order."""
    skates = cohorts.skates_by_order(checklist)
    return add_membership_flag(
        _flag_sharks(resolved, taxa), NAME, skates, SKATES_RESOLVED
    )


def get_case_study_flows(extract: DataFrame, taxa: DataFrame) -> DataFrame:
    """Return one row per flow and matching case study, collapsing foreign channels for skates."""
    views = {
        SKATES: View(col(SKATES), **{CHANNEL: collapsed_channel()}),
        FISH_AND_CHIPS: View(col(FISH_AND_CHIPS), **{CHANNEL: CHANNEL}),
        SILKY: View(col(SILKY), **{CHANNEL: CHANNEL}),
    }
    df = stack_views(
        flag_reported_flows(extract, taxa),
        "cohort",
        views,
        extract.drop(CHANNEL).columns,
    )
    return df.select("cohort", *extract.columns)


def _flag_sharks(flows: DataFrame, taxa: DataFrame) -> DataFrame:
    flagged_df = add_membership_flag(
        flows, NAME, cohorts.fish_and_chips(taxa), FISH_AND_CHIPS
    )
    return flagged_df.withColumn(SILKY, col(NAME) == SILKY_SHARK)
