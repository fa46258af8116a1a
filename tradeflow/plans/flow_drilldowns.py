"""Drill-down queries for the trade report: detail rows, totals and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
)

from tradeflow import study as settings
from tradeflow.columns import (
    CHANNEL,
    CONSUMER,
    CUSTOMS_NAME,
    EXPORTER,
    NAME,
    ROUTE_COLUMNS,
    SOURCE,
    TONNES,
    YEAR,
)
from tradeflow.functions import channels
from tradeflow.functions.aggregates import strict_sum, total
from tradeflow.functions.labels import recode
from tradeflow.functions.years import in_period, in_series
from tradeflow.operators import charts, cohorts, shares, smoothing
from tradeflow.operators.pivot import pivot_totals
from tradeflow.plans.inputs import Study, open_workspace
from tradeflow.reports import case_studies, trade


def release_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the flow table as all jobs do: validated, cast to its schema, with NaN set to null."""
    return Study(spark, folder)["flows"]


def spliced_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flows in the spliced five-edition series, for all taxa and end uses."""
    return release_flows(spark, folder).where(in_series())


def save_extract_by_year(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the extract as Parquet, partitioned by year so single-year reads can be pruned."""
    extract = Study(spark, folder).extract()
    saved = open_workspace(spark, out).publish(
        "extract_by_year", extract, partition_by=[YEAR]
    )
    return saved.select(*extract.columns)


def returning_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return flows that were exported and then re-imported for consumption in the source country."""
    is_reimport = (col(CONSUMER) == col(SOURCE)) & (col(EXPORTER) != col(SOURCE))
    return Study(spark, folder).extract().where(is_reimport & (col(TONNES) > 0))


def focal_country_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flows underlying the focal countries' rows in the export summary."""
    is_focal = col(SOURCE).isin(*settings.FOCAL_COUNTRIES)
    return (
        Study(spark, folder)
        .extract()
        .where(is_focal & in_period(settings.EXPORT_PERIOD))
    )


def unweighed_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return flows with null tonnes and a non-null source, which make its export share null."""
    return Study(spark, folder).extract().where(isnull(TONNES) & isnotnull(SOURCE))


def tope_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flows used in the tope charts: those whose name contains the tope genus."""
    return Study(spark, folder).extract().where(col(NAME).rlike(settings.TOPE_GENUS))


def skate_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return flows with a skate customs name, without collapsing the foreign channels."""
    study = Study(spark, folder)
    return cohorts.cohort_rows(
        study.extract(), cohorts.skates_by_name(study["taxa"]), CUSTOMS_NAME
    )


def names_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct names a checklist must cover, from the extract and the study settings."""
    required_names = cohorts.named_cohort(
        spark, [settings.STUDY_CLASS, settings.SILKY_SHARK]
    )
    return Study(spark, folder).extract().select(NAME).union(required_names).distinct()


def extract_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the extract's row count and its sums of non-null total and foreign tonnes."""
    extract = Study(spark, folder).extract()
    return extract.agg(
        count("*").alias("n_rows"),
        total(TONNES).alias("tonnes"),
        total(TONNES, channels.is_foreign()).alias("foreign_t"),
    )


def route_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum tonnes per route over all years; the total is null if any flow has null tonnes."""
    return (
        Study(spark, folder)
        .extract()
        .groupBy(*ROUTE_COLUMNS)
        .agg(strict_sum(TONNES).alias("tonnes"))
    )


def corridor_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum non-null tonnes per re-export corridor, labelled "source > exporter > consumer"."""
    country_cols = (
        coalesce(column, lit("?")) for column in (SOURCE, EXPORTER, CONSUMER)
    )
    reexports = Study(spark, folder).extract().where(channels.is_reexport())
    by_corridor = reexports.groupBy(concat_ws(" > ", *country_cols).alias("corridor"))
    return by_corridor.agg(total(TONNES).alias("tonnes"))


def cohort_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct names in the extract and sum their non-null tonnes, per cohort."""
    study = Study(spark, folder)
    return case_studies.compute_cohort_totals(
        study.extract(), study["taxa"], study.checklist()
    )


def folded_name_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum non-null tonnes per name after merging the ray orders as in the checklist."""
    name = recode(NAME, settings.MERGED_ORDERS).alias(NAME)
    return (
        Study(spark, folder).extract().groupBy(name).agg(total(TONNES).alias("tonnes"))
    )


def home_and_abroad(spark: SparkSession, folder: str) -> DataFrame:
    """Sum global non-null tonnes per year and channel, with the foreign channels collapsed."""
    channel = channels.collapsed_channel().alias(CHANNEL)
    return (
        Study(spark, folder)
        .extract()
        .groupBy(YEAR, channel)
        .agg(total(TONNES).alias("tonnes"))
    )


def catch_by_fate(spark: SparkSession, folder: str) -> DataFrame:
    """Sum non-null tonnes per source and ``fate``: retained, exported, or null for other channels."""
    grouped = (
        Study(spark, folder).extract().groupBy(SOURCE, channels.fate().alias("fate"))
    )
    return grouped.agg(total(TONNES).alias("tonnes"))


def consumption_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot non-null tonnes per consumer into one column per standard channel and one for the rest."""
    pivot_columns = {
        channels.DOMESTIC: "domestic_t",
        channels.DIRECT: "direct_t",
        channels.INDIRECT: "indirect_t",
    }
    extract = Study(spark, folder).extract()
    return pivot_totals(
        extract,
        [CONSUMER],
        CHANNEL,
        pivot_columns,
        TONNES,
        rest="unclassified",
        skip_nulls=True,
    )


def mean_consumption(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean annual tonnes per consumer for 2013-2023; nulls and missing years count as 0."""
    period = settings.EXPORT_PERIOD
    by_consumer = (
        Study(spark, folder).extract().where(in_period(period)).groupBy(CONSUMER)
    )
    return by_consumer.agg((total(TONNES) / period.n_years).alias("tonnes"))


def major_names(spark: SparkSession, folder: str, min_t: float = 1000.0) -> DataFrame:
    """Return the names with at least ``min_t`` tonnes of consumption over all years."""
    name_totals = (
        Study(spark, folder).extract().groupBy(NAME).agg(total(TONNES).alias("tonnes"))
    )
    return name_totals.where(col("tonnes") >= min_t)


def catch_beside_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Sum non-null catch per source and year, and add the source's mean over the study period."""
    period = settings.STUDY_PERIOD
    by_source_year = (
        Study(spark, folder).extract().where(in_period(period)).groupBy(SOURCE, YEAR)
    )
    mean = F.sum("tonnes").over(Window.partitionBy(SOURCE)) / period.n_years
    return by_source_year.agg(total(TONNES).alias("tonnes")).withColumn("mean_t", mean)


def named_producers(spark: SparkSession, folder: str) -> DataFrame:
    """Sum non-null tonnes per source and add the country name, which is null for unmatched codes."""
    study = Study(spark, folder)
    catch = study.extract().groupBy(SOURCE).agg(total(TONNES).alias("tonnes"))
    return shares.with_country_name(catch, study["countries"])


def export_share_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the axis order of the export share ranking: country name, mean share and position."""
    study = Study(spark, folder)
    ranking = shares.share_ranking(study.extract(), study["countries"])
    return ranking.select("country_name", "share_ave", "position").distinct()


def top_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 reported names by tonnes, before the species split."""
    ranking = charts.top_n_breakdown(Study(spark, folder).extract(), NAME, TONNES, n=20)
    return ranking.select(NAME, col("total").alias("tonnes"), "position")


def top_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 consumers in the extract over all years, broken down by channel."""
    extract = Study(spark, folder).extract()
    ranking = charts.top_n_breakdown(extract, CONSUMER, TONNES, 15, [CHANNEL])
    return ranking.toDF(CONSUMER, CHANNEL, "tonnes", "total_t", "position")


def yearly_intermediaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 re-exporting countries per year."""
    reexports = Study(spark, folder).extract().where(channels.is_reexport())
    ranking = charts.top_n_breakdown(reexports, EXPORTER, TONNES, by=[YEAR])
    return ranking.select(YEAR, EXPORTER, col("total").alias("tonnes"), "position")


def case_study_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 consumers per case study before the species split, broken down by channel."""
    study = Study(spark, folder)
    case_flows = case_studies.get_case_study_flows(study.extract(), study["taxa"])
    ranking = charts.top_n_breakdown(
        case_flows, CONSUMER, TONNES, 20, [CHANNEL], by=["cohort"]
    )
    return ranking.toDF("cohort", CONSUMER, CHANNEL, "tonnes", "total_t", "position")


def name_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual global consumption for names that account for at least 3% of the total."""
    chart_specs = {"names": trade.SeriesSpec(None, NAME, cutoff=0.03)}
    return trade.compute_yearly_series(
        Study(spark, folder).extract(), chart_specs
    ).drop("chart")


def imported_name_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual tonnes for the main names in each country's imports."""
    imports = Study(spark, folder).extract().where(channels.is_foreign())
    series = charts.series_by_category(
        imports, NAME, TONNES, [CONSUMER], 0.03, stacked=False
    )
    return series.toDF(CONSUMER, YEAR, "label", "tonnes")


def producer_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Return annual tonnes by main consumer, faceted by the top five producers."""
    extract = Study(spark, folder).extract()
    panels = charts.series_faceted(extract, SOURCE, CONSUMER, TONNES, n_facets=5)
    return panels.toDF(SOURCE, YEAR, "label", "tonnes")


def reexport_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main re-export paths from producer through intermediary to consumer."""
    reexports = Study(spark, folder).extract().where(channels.is_reexport())
    paths = charts.flow_paths(reexports, [SOURCE, EXPORTER, CONSUMER], TONNES)
    return paths.withColumnRenamed(TONNES, "tonnes")


def smoothed_export_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the report's LOESS export share curve for all exporting countries, not just focal ones."""
    panel = shares.export_panel(Study(spark, folder).extract())
    return smoothing.loess_fit(panel, shares.CATCH, "share", by=[SOURCE])
