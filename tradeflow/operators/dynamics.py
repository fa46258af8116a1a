"""Year-over-year trade metrics: route activity and supply turnover.

Flows are aggregated first, so each window partition has at most one row per year and label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    least,
    lit,
    min_by,
    row_number,
    when,
)

from tradeflow.columns import CONSUMER, NAME, SOURCE, TONNES, YEAR
from tradeflow.functions.channels import is_foreign
from tradeflow.operators.views import View, stack_views
from tradeflow.study import EDITION_WINDOWS, EditionWindow

# Turnover below this threshold is treated as floating-point error.
_MIN_TURNOVER = 1e-6


def route_spells(
    flows: DataFrame, windows: Sequence[EditionWindow] = EDITION_WINDOWS
) -> DataFrame:
    """Find spells: runs of consecutive years in which a source ships a taxon to a consumer.

    ``gap_years`` counts inactive years since the route's previous spell. ``starts_at_splice`` flags
    spells starting in the first year of a later customs edition, which may be artefacts of the
    edition change.
    """
    route_keys = [SOURCE, CONSUMER, NAME]
    route_window = Window.partitionBy(*route_keys).orderBy(YEAR)
    splice_years = [
        window.first for window in sorted(windows, key=lambda window: window.last)[1:]
    ]
    is_shipment = (
        is_foreign() & (col(TONNES) > 0) & isnotnull(SOURCE) & isnotnull(CONSUMER)
    )
    return (
        flows.where(is_shipment)
        .groupBy(*route_keys, YEAR)
        .agg(F.sum(TONNES).alias("tonnes"))
        .withColumns(
            {
                "spell": col(YEAR) - row_number().over(route_window),
                "gap": col(YEAR) - lag(YEAR).over(route_window) - 1,
            }
        )
        .groupBy(*route_keys, "spell")
        .agg(
            F.min(YEAR).alias("first_year"),
            F.max(YEAR).alias("last_year"),
            F.sum("tonnes").alias("tonnes"),
            min_by("gap", YEAR).alias("gap_years"),
            F.min(YEAR).isin(splice_years).alias("starts_at_splice"),
        )
        .drop("spell")
    )


def supply_turnover(flows: DataFrame) -> DataFrame:
    """Compute concentration and turnover of the producer and taxon mixes per consumer and year.

    ``concentration`` is the sum of squared shares (Herfindahl-Hirschman index). ``turnover`` is the
    fraction of the mix that changed since the previous calendar year, or null if the consumer had
    no flows in that year.
    """
    mixes = {"producers": View(label=SOURCE), "taxa": View(label=NAME)}
    market_keys = ["mix", CONSUMER]
    supplies = stack_views(
        flows.where(col(TONNES) > 0), "mix", mixes, [CONSUMER, YEAR, TONNES]
    )
    supplies = supplies.groupBy(*market_keys, YEAR, "label").agg(
        F.sum(TONNES).alias("tonnes")
    )

    def build_prior_year_window(*keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(YEAR).rangeBetween(-1, -1)

    share = col("tonnes") / F.sum("tonnes").over(Window.partitionBy(*market_keys, YEAR))
    prior_share = coalesce(
        F.sum("share").over(build_prior_year_window(*market_keys, "label")), lit(0.0)
    )
    # Both mixes sum to 1, so half the sum of absolute differences equals 1 minus their overlap.
    raw_turnover = 1 - col("in_common")
    turnover = when(raw_turnover < _MIN_TURNOVER, 0.0).otherwise(raw_turnover)
    return (
        supplies.repartition(*market_keys)
        .withColumn("share", share)
        .withColumn("in_common", least("share", prior_share))
        .groupBy(*market_keys, YEAR)
        .agg(
            F.sum("tonnes").alias("tonnes"),
            count("*").alias("n_labels"),
            F.sum(F.pow("share", 2)).alias("concentration"),
            F.sum("in_common").alias("in_common"),
        )
        .withColumn(
            "turnover",
            when(count("*").over(build_prior_year_window(*market_keys)) > 0, turnover),
        )
        .drop("in_common")
    )
