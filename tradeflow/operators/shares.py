"""Export shares: the percentage of each country's catch that is consumed abroad.

Every operator here aggregates the flows before applying window functions, so a window partition
holds only the channels of one year or the years of one country.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    dense_rank,
    isnotnull,
    regr_slope,
    when,
)

from tradeflow.columns import CHANNEL, CONSUMER, EXPORTER, NAME, SOURCE, TONNES, YEAR
from tradeflow.functions.aggregates import percent, strict_sum, strict_sum_over, total
from tradeflow.functions.channels import (
    collapsed_channel,
    is_domestic,
    is_foreign,
    is_reexport,
)
from tradeflow.functions.years import in_period
from tradeflow.operators.joins import join_lookup
from tradeflow.operators.views import View, stack_views
from tradeflow.study import EXPORT_PERIOD, STUDY_PERIOD, Period

# Catch is the tonnage of all flows originating in a country. It is not read from the landings table.
CATCH = "landings_quantity_t"
EXPORTS = "export_quantity_t"

# Slopes below this many percentage points per year are rounding error from a constant share.
_FLAT_SLOPE = 1e-6


def channel_shares(flows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return channel tonnes and percentages per year, source and ``by``, merging foreign channels."""
    keys = [YEAR, SOURCE, *by]
    return (
        flows.groupBy(*keys, collapsed_channel().alias(CHANNEL))
        .agg(strict_sum(TONNES).alias(TONNES))
        .withColumn(
            "share", percent(TONNES, strict_sum_over(TONNES, Window.partitionBy(*keys)))
        )
    )


def yearly_exports(flows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return export share, catch and exports per year, source and ``by``, for a table or stream.

    ``has_exports`` distinguishes a year with no foreign rows from one where they sum to zero.
    """
    foreign = is_foreign()
    totals = flows.groupBy(YEAR, SOURCE, *by).agg(
        strict_sum(TONNES).alias(CATCH),
        strict_sum(TONNES, foreign).alias(EXPORTS),
        (count_if(foreign) > 0).alias("has_exports"),
    )
    share = percent(EXPORTS, CATCH).alias("share")
    return totals.select(YEAR, SOURCE, *by, share, CATCH, EXPORTS, "has_exports")


def export_panel(flows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return :func:`yearly_exports` for the years in which the source exported."""
    return yearly_exports(flows, by).where("has_exports").drop("has_exports")


def period_summary(flows: DataFrame, period: Period = EXPORT_PERIOD) -> DataFrame:
    """Return each exporting source's mean yearly export share, catch and exports.

    The means divide by the length of the period, so that a year without rows counts as zero.
    """
    has_exports = col("has_exports")
    return (
        yearly_exports(flows.where(in_period(period)))
        .groupBy(SOURCE)
        .agg(
            (strict_sum("share", has_exports) / period.n_years).alias(
                "export_percent_ave"
            ),
            (strict_sum(CATCH) / period.n_years).alias(CATCH),
            (strict_sum(EXPORTS) / period.n_years).alias(EXPORTS),
            bool_or(has_exports).alias("ever_exported"),
        )
        .where("ever_exported")
        .drop("ever_exported")
    )


def summary_totals(summary: DataFrame) -> DataFrame:
    """Return the grand totals of a :func:`period_summary` over sources with complete tonnage."""
    is_complete = isnotnull(CATCH)
    return summary.agg(
        count("*").alias("n_sources"),
        count_if(~is_complete).alias("n_incomplete"),
        total(CATCH).alias(CATCH),
        total(EXPORTS, is_complete).alias(EXPORTS),
    )


def with_country_name(
    df: DataFrame, countries: DataFrame, code_column: str = SOURCE
) -> DataFrame:
    """Add ``country_name`` by looking up ``code_column``. Unmatched codes get null."""
    names = countries.select(col("iso3c").alias(code_column), "country_name")
    return join_lookup(df, names, [code_column], "left")


def share_ranking(
    flows: DataFrame, countries: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the yearly export shares of named countries, ranked by ascending long-run mean.

    The unpartitioned ranking window holds at most one row per year for each entry of ``countries``.
    """
    mean_share = (
        strict_sum_over("share", Window.partitionBy("country_name")) / period.n_years
    )
    rank_window = Window.orderBy(
        F.round("share_ave", 6).asc_nulls_last(), "country_name"
    )
    return (
        with_country_name(export_panel(flows), countries)
        .where(isnotnull("country_name"))
        .select(YEAR, SOURCE, "country_name", col(EXPORTS).alias(TONNES), "share")
        .withColumn("share_ave", mean_share)
        .withColumn("position", dense_rank().over(rank_window))
    )


def share_slopes(flows: DataFrame, min_years: int = 5) -> DataFrame:
    """Fit the least-squares export share trend (percentage points a year) per source and taxon."""
    slope = regr_slope("share", YEAR)
    return (
        yearly_exports(flows.where(col(TONNES) > 0), by=[NAME])
        .groupBy(SOURCE, NAME)
        .agg(
            count("*").cast("int").alias("n_years"),
            avg("share").alias("mean_share"),
            when(F.abs(slope) < _FLAT_SLOPE, 0.0).otherwise(slope).alias("slope"),
        )
        .where(col("n_years") >= min_years)
    )


def supply_balance(flows: DataFrame) -> DataFrame:
    """Return retained catch, exports, imports, re-exports and import share per year and country."""
    roles = {
        "retained_t": View(is_domestic(), country=SOURCE),
        "exported_t": View(is_foreign(), country=SOURCE),
        "imported_t": View(is_foreign(), country=CONSUMER),
        "reexported_t": View(is_reexport(), country=EXPORTER),
    }
    consumption = col("retained_t") + col("imported_t")
    return (
        stack_views(flows, "role", roles, keep=[YEAR, TONNES])
        .groupBy(YEAR, "country")
        .agg(*(total(TONNES, col("role") == role).alias(role) for role in roles))
        .withColumn("import_share", percent("imported_t", consumption))
    )
