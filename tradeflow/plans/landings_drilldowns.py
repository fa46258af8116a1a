"""Drill-down queries for the landings side of the species split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit, lower

from tradeflow.columns import NAME, ROUTE_COLUMNS, SOURCE, TONNES
from tradeflow.functions.aggregates import percent
from tradeflow.operators import quality, risk
from tradeflow.operators import split_steps as steps
from tradeflow.operators.joins import salted_join, join_lookup, full_outer_totals
from tradeflow.operators.ledger import opening_balances
from tradeflow.operators.species_split import latent_flows
from tradeflow.plans.inputs import Study, open_workspace
from tradeflow.plans.releases import cohort_production
from tradeflow.runtime.scratch import materialize
from tradeflow.runtime.sizing import materialize_if_large
from tradeflow.sources.published import CSV


def profile_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the landings table: the type and missing value count of each column."""
    return quality.profile_table(Study(spark, folder).stored("landings"))


def save_cohort_production(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write reported shark and ray production as CSV with a header, and read it back."""
    production = cohort_production(spark, folder)
    return open_workspace(spark, out).publish("cohort_production", production, CSV)


def counted_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landings records included in the ledger, using the flow table's column names."""
    return Study(spark, folder).landing_lines()


def landings_as_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Convert all landings to domestic flows, equivalent to running the split with no flows."""
    grouped = counted_landings(spark, folder).groupBy(SOURCE, NAME)
    return latent_flows(grouped.agg(F.sum("landings").alias(TONNES)))


def catch_records(spark: SparkSession, folder: str) -> DataFrame:
    """Union production and landings records; year, habitat and method are null for landings."""
    production = cohort_production(spark, folder).withColumn(
        "origin", lit("production")
    )
    landings = counted_landings(spark, folder).toDF(
        "country_iso3c", NAME, "live_weight_t"
    )
    return production.unionByName(
        landings.withColumn("origin", lit("landings")), allowMissingColumns=True
    )


def landings_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records and distinct case variants of each species name."""
    by_name = Study(spark, folder)["landings"].groupBy(lower("species").alias(NAME))
    return by_name.agg(
        count("*").alias("n_lines"), count_distinct("species").alias("n_spellings")
    )


def genus_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each species' percentage of landings within its source and genus, before any debits."""
    study = Study(spark, folder)
    balances = opening_balances(study.landing_lines(), study.checklist()).where(
        isnotnull("genus")
    )
    share = percent(
        "landings", F.sum("landings").over(Window.partitionBy(SOURCE, "genus"))
    )
    return balances.select(SOURCE, "genus", NAME, "landings", share.alias("share"))


def landings_with_status(spark: SparkSession, folder: str) -> DataFrame:
    """Left join species status and risk score onto the landings records included in the ledger."""
    study = Study(spark, folder)
    scores = study.scores().withColumnRenamed("species", NAME)
    return join_lookup(study.landing_lines(), scores, [NAME], "left")


def landings_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Sum landings per status and add a sort key from critically endangered to least concern."""
    by_status = landings_with_status(spark, folder).groupBy("status")
    status_totals = by_status.agg(F.sum("landings").alias("tonnes"))
    return status_totals.withColumn("status_order", risk.status_order())


def landings_risk_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tonnage-weighted extinction risk of each country's landings of scored species."""
    landings = landings_with_status(spark, folder).withColumnRenamed("landings", TONNES)
    return risk.risk_index(landings, [SOURCE], skip_unscored=True)


def species_level_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean flows whose name matches a species in the checklist."""
    study = Study(spark, folder)
    return join_lookup(study.mean_flows(), study.checklist(), [NAME], "left_semi")


def coarse_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean flows whose name does not match a species in the checklist."""
    study = Study(spark, folder)
    return join_lookup(study.mean_flows(), study.checklist(), [NAME], "left_anti")


def flows_with_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Add the source's total landings to each mean flow, or null if the source has none."""
    study = Study(spark, folder)
    source_totals = (
        study.landing_lines()
        .groupBy(SOURCE)
        .agg(F.sum("landings").alias("landings_total"))
    )
    return join_lookup(
        study.mean_flows(), materialize_if_large(source_totals), [SOURCE], "left"
    )


def genus_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each genus-level mean flow into one row per species in that genus."""
    study = Study(spark, folder)
    candidates = study.checklist().select("genus", NAME).toDF(NAME, "candidate")
    return salted_join(study.mean_flows(), candidates, [NAME], spread_by=ROUTE_COLUMNS)


def genus_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate genus-level flows to species, the first higher-rank step of the split."""
    study = Study(spark, folder)
    flows = materialize(study.mean_flows(), "mean-flows")
    genus_flows = steps.flows_at_rank(flows, study.checklist(), "genus")
    return steps.allocate_rank(genus_flows, _debit_species_flows(study, flows), "genus")


def species_debits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the balances remaining after debiting species-level flows, with the debited amounts."""
    study = Study(spark, folder)
    ledger = _debit_species_flows(study, study.mean_flows())
    opening_balance = (col(steps.BALANCE) + col("debit_t")).alias("opening_t")
    return ledger.select(SOURCE, NAME, opening_balance, "debit_t", steps.BALANCE)


def traded_and_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join global mean flow and landings totals by name; an unmatched side is null."""
    study = Study(spark, folder)
    flows = study.mean_flows().select(NAME, col(TONNES).alias("flow_t"))
    landings = study.landing_lines().select(NAME, col("landings").alias("landings_t"))
    return full_outer_totals(flows, landings, [NAME])


def trade_of_landed_species(spark: SparkSession, folder: str) -> DataFrame:
    """Return each name in the landings with its mean flow total, or 0 if it has no flows."""
    return (
        traded_and_landed(spark, folder)
        .dropna(subset="landings_t")
        .fillna({"flow_t": 0.0})
    )


def species_reporting_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare flows to landings per landed name: absolute gap and flows as a percent of landings."""
    gap = F.abs(col("landings_t") - col("flow_t"))
    return trade_of_landed_species(spark, folder).withColumns(
        {"gap_t": gap, "named_share": percent("flow_t", "landings_t")}
    )


def _debit_species_flows(study: Study, flows: DataFrame) -> DataFrame:
    opening_ledger = steps.open_ledger(study.landing_lines(), study.checklist())
    return steps.debit_ledger(
        opening_ledger, steps.flows_at_rank(flows, study.checklist(), "species")
    )
