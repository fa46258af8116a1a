"""Tables for the species-level report, built from the disaggregated flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from tradeflow.columns import (
    CHANNEL,
    CONSUMER,
    EXPORTER,
    NAME,
    PROVENANCE,
    SOURCE,
    TONNES,
)
from tradeflow.functions.aggregates import total
from tradeflow.functions.channels import fate, is_traded
from tradeflow.functions.labels import look_up
from tradeflow.operators import charts, cohorts, risk
from tradeflow.operators.views import View, stack_views
from tradeflow.reports.case_studies import (
    FISH_AND_CHIPS,
    SILKY,
    SKATES_RESOLVED,
    flag_resolved_flows,
)

# Top-N limit for each leaderboard.
LEADERBOARD_SIZES = {
    "species": 15,
    "producers": 25,
    "provenance": 25,
    "producers_unresolved": 25,
    "consumers": 15,
    "exporters": 15,
}


def league_tables(resolved: DataFrame, extract: DataFrame) -> DataFrame:
    """Rank the top species, producers, consumers and exporters, split by channel or provenance.

    ``producers_unresolved`` ranks the producers in the full extract for comparison.
    """
    leaderboard_views = {
        "species": View(label=NAME, segment=CHANNEL),
        "producers": View(label=SOURCE, segment=CHANNEL),
        "provenance": View(label=SOURCE, segment=PROVENANCE),
        "consumers": View(label=CONSUMER, segment=CHANNEL),
        "exporters": View(is_traded(), label=EXPORTER, segment=CHANNEL),
    }
    unresolved_df = extract.select(lit("producers_unresolved"), SOURCE, CHANNEL, TONNES)
    df = stack_views(resolved, "board", leaderboard_views, keep=[TONNES]).union(
        unresolved_df
    )
    max_size = max(LEADERBOARD_SIZES.values())
    return (
        charts.top_n_breakdown(df, "label", TONNES, max_size, ["segment"], by=["board"])
        .where(col("position") <= look_up("board", LEADERBOARD_SIZES))
        .withColumnsRenamed({TONNES: "tonnes", "total": "total_t"})
    )


def case_rankings(
    resolved: DataFrame, taxa: DataFrame, checklist: DataFrame, n: int = 20
) -> DataFrame:
    """Rank the top species and consumers per case study, and the top silky shark producers."""
    cohort_views = {
        cohort: View(col(cohort)) for cohort in (SKATES_RESOLVED, FISH_AND_CHIPS, SILKY)
    }
    leaderboard_views = {
        "species": View(label=NAME),
        "consumers": View(label=CONSUMER),
        "producers": View(col("cohort") == SILKY, label=SOURCE),
    }
    df = flag_resolved_flows(resolved, taxa, checklist)
    df = stack_views(
        df, "cohort", cohort_views, keep=[NAME, SOURCE, CONSUMER, CHANNEL, TONNES]
    )
    df = stack_views(df, "board", leaderboard_views, keep=["cohort", CHANNEL, TONNES])
    ranking_df = charts.top_n_breakdown(
        df, "label", TONNES, n, [CHANNEL], by=["cohort", "board"]
    )
    return ranking_df.withColumnsRenamed({TONNES: "tonnes", "total": "total_t"})


def case_links(resolved: DataFrame, taxa: DataFrame, checklist: DataFrame) -> DataFrame:
    """Build species-producer-consumer links per case study. Silky shark uses traded flows only."""
    cohort_views = {
        SKATES_RESOLVED: View(col(SKATES_RESOLVED)),
        FISH_AND_CHIPS: View(col(FISH_AND_CHIPS)),
        SILKY: View(col(SILKY) & is_traded()),
    }
    stage_cols = [NAME, SOURCE, CONSUMER]
    df = stack_views(
        flag_resolved_flows(resolved, taxa, checklist),
        "cohort",
        cohort_views,
        [*stage_cols, TONNES],
    )
    paths_df = charts.flow_paths(df, stage_cols, TONNES, by=["cohort"])
    return charts.path_links(
        paths_df, stage_cols, TONNES, ["cohort"]
    ).withColumnRenamed(TONNES, "tonnes")


def retained_exported(resolved: DataFrame) -> DataFrame:
    """Sum exported, retained and unclassified tonnes per species."""
    flow_category = fate()
    return resolved.groupBy(NAME).agg(
        total(TONNES, flow_category == "exported").alias("exported"),
        total(TONNES, flow_category == "retained").alias("retained"),
        total(TONNES, flow_category.isNull()).alias("unclassified"),
    )


def get_assessed_fish_and_chips_flows(
    resolved: DataFrame, taxa: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return the assessed fish-and-chips flows used to compute the report's risk indices."""
    return risk.assessed_flows(
        cohorts.cohort_rows(resolved, cohorts.fish_and_chips(taxa)), scores
    )


def risk_comparison(
    resolved: DataFrame, taxa: DataFrame, scores: DataFrame
) -> DataFrame:
    """Compare each country's production and consumption risk for fish-and-chips species."""
    return risk.risk_comparison(
        get_assessed_fish_and_chips_flows(resolved, taxa, scores)
    )


def risk_breakdown(resolved: DataFrame, scores: DataFrame, n: int = 20) -> DataFrame:
    """Rank the top consumers and producers of all assessed species, split by risk category."""
    side_views = {"consumer": View(country=CONSUMER), "producer": View(country=SOURCE)}
    df = stack_views(
        _assign_risk_category(resolved, scores),
        "side",
        side_views,
        keep=["status", TONNES],
    )
    return charts.top_n_breakdown(
        df, "country", TONNES, n, ["status"], by=["side"]
    ).select(
        "side",
        "country",
        "status",
        risk.status_order().alias("status_order"),
        col(TONNES).alias("tonnes"),
        col("total").alias("total_t"),
        "position",
    )


def risk_flow_paths(resolved: DataFrame, scores: DataFrame) -> DataFrame:
    """Build paths from risk category through producer to consumer, for all and traded flows."""
    scope_views = {"all": View(), "traded": View(is_traded())}
    stage_cols = ["status", SOURCE, CONSUMER]
    df = stack_views(
        _assign_risk_category(resolved, scores),
        "scope",
        scope_views,
        keep=[*stage_cols, TONNES],
    )
    paths_df = charts.flow_paths(df, stage_cols, TONNES, by=["scope"])
    return paths_df.toDF("scope", "status", "producer", "consumer", "tonnes")


def _assign_risk_category(resolved: DataFrame, scores: DataFrame) -> DataFrame:
    """Return assessed flows, setting ``status`` to null where it is not a risk category."""
    category = when(isnotnull("rl_score"), col("status"))
    return risk.assessed_flows(resolved, scores).withColumn("status", category)
