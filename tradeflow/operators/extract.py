"""Extract a consistent time series of the study group's food flows from a release."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from tradeflow.columns import EDITION, END_USE, TONNES, YEAR
from tradeflow.functions.aggregates import total
from tradeflow.functions.years import in_series
from tradeflow.operators.cohorts import cohort_rows, sharks_and_rays
from tradeflow.study import EDITION_WINDOWS, FOOD_END_USE, EditionWindow


def extract_flows(
    flows: DataFrame,
    cohort: DataFrame,
    windows: Sequence[EditionWindow] = EDITION_WINDOWS,
    end_use: str = FOOD_END_USE,
) -> DataFrame:
    """Filter flows to one cohort and end use, taking each year from a single customs edition.

    Accepts any batch or streaming DataFrame with the flow label columns and does not shuffle it.
    """
    return cohort_rows(
        flows.where((col(END_USE) == end_use) & in_series(windows)), cohort
    )


def study_extract(flows: DataFrame, taxa: DataFrame) -> DataFrame:
    """Return the study's base extract: shark and ray flows for human consumption."""
    return extract_flows(flows, sharks_and_rays(taxa))


def edition_coverage(
    flows: DataFrame,
    cohort: DataFrame,
    windows: Sequence[EditionWindow] = EDITION_WINDOWS,
    end_use: str = FOOD_END_USE,
) -> DataFrame:
    """Return row count, tonnes and tonnage ratio to the series' edition, per year and edition."""
    series_tonnes = F.max(when(col("in_series"), col("tonnes"))).over(
        Window.partitionBy(YEAR)
    )
    return (
        cohort_rows(flows.where(col(END_USE) == end_use), cohort)
        .groupBy(YEAR, EDITION)
        .agg(count("*").alias("n_rows"), total(TONNES).alias("tonnes"))
        .withColumn("in_series", coalesce(in_series(windows), lit(False)))
        .withColumn("ratio_to_series", try_divide("tonnes", series_tonnes))
    )
