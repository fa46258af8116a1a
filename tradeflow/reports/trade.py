"""Exploratory trade report built from the extract as originally reported."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tradeflow.columns import (
    CHANNEL,
    CONSUMER,
    CUSTOMS_NAME,
    EXPORTER,
    KG_PER_PERSON,
    NAME,
    SOURCE,
    TONNES,
    YEAR,
)
from tradeflow.functions.channels import collapsed_channel, is_foreign, is_reexport
from tradeflow.functions.labels import look_up
from tradeflow.functions.years import in_period
from tradeflow.operators import charts, cohorts
from tradeflow.operators.shares import CATCH, EXPORTS, export_panel
from tradeflow.operators.smoothing import loess_band, loess_fit
from tradeflow.operators.views import View, stack_views
from tradeflow.reports.case_studies import (
    FISH_AND_CHIPS,
    SILKY,
    SKATES,
    flag_reported_flows,
)
from tradeflow.study import (
    FOCAL_COUNTRIES,
    RECENT_PERIOD,
    SKATE_ORDER,
    STUDY_PERIOD,
    TOPE_GENUS,
)


class SeriesSpec(View):
    """Spec for a yearly chart of the rows matching ``where``, with one line per major ``label``."""

    def __init__(
        self,
        where: Column | None,
        label: str,
        cutoff: float = 0.05,
        stacked: bool = True,
    ) -> None:
        super().__init__(where, label=label)
        self.cutoff = cutoff
        self.stacked = stacked


def compute_yearly_series(
    flows: DataFrame, specs: Mapping[str, SeriesSpec]
) -> DataFrame:
    """Aggregate tonnes by chart, year and label for all ``specs`` in one scan of the flows."""
    return charts.series_by_category(
        stack_views(flows, "chart", specs, keep=[YEAR, TONNES]),
        "label",
        TONNES,
        by=["chart"],
        cutoff=look_up("chart", {name: spec.cutoff for name, spec in specs.items()}),
        stacked=look_up("chart", {name: spec.stacked for name, spec in specs.items()}),
    ).withColumnRenamed(TONNES, "tonnes")


def export_share_trends(
    extract: DataFrame, countries: Sequence[str] = FOCAL_COUNTRIES
) -> DataFrame:
    """Compute yearly export shares for the total catch of ``countries`` and for tope worldwide."""
    views = {
        "focal": View(col(SOURCE).isin(*countries), sciname=lit(None).cast("string")),
        "tope": View(_is_tope(), sciname=NAME),
    }
    stacked_df = stack_views(
        extract, "chart", views, keep=[YEAR, SOURCE, CHANNEL, TONNES]
    )
    shares_df = export_panel(stacked_df, by=["chart", NAME])
    return shares_df.select(
        "chart", YEAR, SOURCE, NAME, col(EXPORTS).alias(TONNES), "share"
    )


def country_profile(
    extract: DataFrame, countries: Sequence[str] = FOCAL_COUNTRIES
) -> DataFrame:
    """Return yearly export share and catch per country, with a LOESS fit of share on catch."""
    panel_df = export_panel(extract.where(col(SOURCE).isin(*countries)))
    return loess_fit(panel_df, CATCH, "share", by=[SOURCE])


def compute_share_curve_band(extract: DataFrame) -> DataFrame:
    """Fit a LOESS curve of export share on catch per country, with its 95% confidence band."""
    return loess_band(export_panel(extract), CATCH, "share", by=[SOURCE])


def channel_series(extract: DataFrame) -> DataFrame:
    """Aggregate global consumption by year and channel."""
    return compute_yearly_series(extract, {"channels": SeriesSpec(None, CHANNEL)}).drop(
        "chart"
    )


def intermediary_series(extract: DataFrame) -> DataFrame:
    """Return yearly tonnes re-exported by the main intermediaries."""
    return compute_yearly_series(
        extract, {"intermediaries": SeriesSpec(is_reexport(), EXPORTER)}
    ).drop("chart")


def intermediary_ranking(
    extract: DataFrame, year: int = STUDY_PERIOD.last, n: int = 10
) -> DataFrame:
    """Return the top ``n`` countries by tonnes re-exported in ``year``."""
    reexports_df = extract.where(is_reexport() & (col(YEAR) == year))
    ranking_df = charts.top_n_breakdown(reexports_df, EXPORTER, TONNES, n, by=[YEAR])
    return ranking_df.select(EXPORTER, col(TONNES).alias("tonnes"), "position")


def tope_partner_series(extract: DataFrame) -> DataFrame:
    """Return yearly tope shark destinations for its main producers and origins for its main market."""
    is_main_producer_export = is_foreign() & col(SOURCE).isin("ARG", "NZL", "ZAF")
    specs = {
        "exports": SeriesSpec(is_main_producer_export, CONSUMER, stacked=False),
        "to_aus": SeriesSpec(_is_consumer_country("AUS"), SOURCE, cutoff=0.03),
        "from_arg": SeriesSpec(_is_source_country("ARG"), CONSUMER, cutoff=0.01),
    }
    return compute_yearly_series(extract.where(_is_tope()), specs)


def market_partner_series(extract: DataFrame, taxa: DataFrame) -> DataFrame:
    """Return yearly tonnes by supplier, buyer or taxon in key skate and fish-and-chips markets."""
    is_skate = col(SKATES)
    is_fish_and_chips = col(FISH_AND_CHIPS)
    is_korean_import = is_foreign() & _is_consumer_country("KOR")
    specs = {
        "skates_from_arg": SeriesSpec(
            is_skate & _is_source_country("ARG"), CONSUMER, cutoff=0.03
        ),
        "skates_from_kor": SeriesSpec(
            is_skate & _is_source_country("KOR"), CONSUMER, cutoff=0.03
        ),
        "skates_to_kor": SeriesSpec(is_skate & is_korean_import, SOURCE, cutoff=0.03),
        "all_to_kor": SeriesSpec(is_korean_import, SOURCE, cutoff=0.03),
        "chips_to_gbr": SeriesSpec(
            is_fish_and_chips & _is_consumer_country("GBR"), SOURCE
        ),
        "chips_taxa_to_gbr": SeriesSpec(
            is_fish_and_chips & is_foreign() & _is_consumer_country("GBR"),
            NAME,
            cutoff=0.03,
        ),
    }
    return compute_yearly_series(flag_reported_flows(extract, taxa), specs)


def case_study_series(extract: DataFrame, taxa: DataFrame) -> DataFrame:
    """Return yearly tonnes by main producer and consumer for each case study."""
    is_skate = col(SKATES)
    is_fish_and_chips = col(FISH_AND_CHIPS)
    is_silky = col(SILKY)
    specs = {
        "skates_consumers": SeriesSpec(is_skate, CONSUMER),
        "skates_importers": SeriesSpec(is_skate & is_foreign(), CONSUMER),
        "chips_producers": SeriesSpec(is_fish_and_chips, SOURCE),
        "chips_consumers": SeriesSpec(is_fish_and_chips, CONSUMER),
        "silky_producers": SeriesSpec(is_silky, SOURCE, cutoff=0.03),
        "silky_consumers": SeriesSpec(is_silky, CONSUMER, cutoff=0.03),
    }
    return compute_yearly_series(flag_reported_flows(extract, taxa), specs)


def compute_all_partner_series(extract: DataFrame, cutoff: float = 0.03) -> DataFrame:
    """Compute yearly tonnes by destination for every producer and by origin for every consumer."""
    direction_views = {
        "destinations": View(is_foreign(), country=SOURCE, partner=CONSUMER),
        "origins": View(is_foreign(), country=CONSUMER, partner=SOURCE),
    }
    stacked_df = stack_views(extract, "direction", direction_views, keep=[YEAR, TONNES])
    return charts.series_by_category(
        stacked_df,
        "partner",
        TONNES,
        by=["direction", "country"],
        cutoff=cutoff,
        stacked=False,
    ).withColumnRenamed(TONNES, "tonnes")


def skate_series_by_channel(extract: DataFrame, taxa: DataFrame) -> DataFrame:
    """Return yearly skate consumption by main consumer, faceted by channel."""
    skates_df = cohorts.cohort_rows(
        extract, cohorts.skates_by_name(taxa), key=CUSTOMS_NAME
    )
    views = {SKATES: View(panel=collapsed_channel(), label=CONSUMER)}
    stacked_df = stack_views(skates_df, "chart", views, keep=[YEAR, TONNES])
    faceted_df = charts.series_faceted(
        stacked_df, "panel", "label", TONNES, by=["chart"]
    )
    return faceted_df.drop("chart").toDF(CHANNEL, YEAR, "label", "tonnes")


def case_study_paths(extract: DataFrame, taxa: DataFrame) -> DataFrame:
    """Return recent trade paths (taxon, producer, consumer) for each case study.

    Skates identified only to order level are excluded because they would dominate the diagram.
    """
    views = {
        SKATES: View(col(SKATES) & (col(NAME) != SKATE_ORDER)),
        FISH_AND_CHIPS: View(col(FISH_AND_CHIPS)),
        SILKY: View(col(SILKY)),
    }
    recent_df = flag_reported_flows(
        extract.where(is_foreign() & in_period(RECENT_PERIOD)), taxa
    )
    stage_columns = [CUSTOMS_NAME, SOURCE, CONSUMER]
    stacked_df = stack_views(recent_df, "cohort", views, keep=[*stage_columns, TONNES])
    paths_df = charts.flow_paths(stacked_df, stage_columns, TONNES, by=["cohort"])
    return paths_df.toDF("cohort", "taxon", "producer", "consumer", "tonnes")


def per_capita_ranking(
    extract: DataFrame, taxa: DataFrame, year: int = STUDY_PERIOD.last, n: int = 10
) -> DataFrame:
    """Return the top ``n`` consumer countries per capita for fish and chips and for silky shark."""
    consumption_df = flag_reported_flows(extract.where(col(YEAR) == year), taxa)
    views = {
        cohort: View(col(cohort), kg=KG_PER_PERSON)
        for cohort in (FISH_AND_CHIPS, SILKY)
    }
    stacked_df = stack_views(consumption_df, "cohort", views, keep=[CONSUMER, CHANNEL])
    ranking_df = charts.top_n_breakdown(
        stacked_df, CONSUMER, "kg", n, [CHANNEL], by=["cohort"]
    )
    return ranking_df.withColumnRenamed("total", "total_kg")


def _is_tope() -> Column:
    return col(NAME).contains(TOPE_GENUS)


def _is_source_country(country: str) -> Column:
    return col(SOURCE) == country


def _is_consumer_country(country: str) -> Column:
    return col(CONSUMER) == country
