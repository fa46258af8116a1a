"""Configuration for the shark and ray study. Operators use these values as defaults."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar years."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"period {self.first}-{self.last} ends before it starts")

    @property
    def n_years(self) -> int:
        return self.last - self.first + 1


@dataclass(frozen=True)
class EditionWindow:
    """The year range sourced from one customs code edition; ``first=None`` means no lower bound."""

    edition: str
    first: int | None
    last: int


# Each lot is estimated under several customs editions. The time series uses one edition per year.
EDITION_WINDOWS = (
    EditionWindow("HS96", None, 2003),
    EditionWindow("HS02", 2004, 2009),
    EditionWindow("HS07", 2010, 2012),
    EditionWindow("HS12", 2013, 2020),
    EditionWindow("HS17", 2021, 2023),
)
FOUR_EDITION_WINDOWS = EDITION_WINDOWS[:4]

# Alternative time series that switches to each edition in the year it took effect.
EARLY_ADOPTION_WINDOWS = (
    EditionWindow("HS96", None, 2001),
    EditionWindow("HS02", 2002, 2006),
    EditionWindow("HS07", 2007, 2011),
    EditionWindow("HS12", 2012, 2016),
    EditionWindow("HS17", 2017, 2023),
)

# Year ranges for the full study, the export summary, the species split and the path diagrams.
STUDY_PERIOD = Period(1996, 2023)
EXPORT_PERIOD = Period(2013, 2023)
SPLIT_PERIOD = Period(2012, 2019)
RECENT_PERIOD = Period(2017, 2023)

# The end use under study, and the placeholder code for an unidentified country.
FOOD_END_USE = "direct human consumption"
UNKNOWN_COUNTRY = "unknown"

# Producer countries that are profiled individually.
FOCAL_COUNTRIES = ("ECU", "BRA", "SYC", "ESP", "ARG", "IDN", "KOR", "CHN", "IND", "TWN")

# The taxa that define the study group and its case studies.
STUDY_SUPERCLASS = "chondrichthyes"
STUDY_CLASS = "elasmobranchii"
SKATE_ORDER = "rajiformes"
SKATE_KEYWORD = "skate"
TOPE_GENUS = "galeorhinus"
FISH_AND_CHIPS_GENERA = ("galeorhinus", "squalus", "scyliorhinus", "mustelus")
SILKY_SHARK = "carcharhinus falciformis"

# Ray orders that are distinct in the checklist but reported as skates in trade statistics.
MERGED_ORDERS = {
    "myliobatiformes": SKATE_ORDER,
    "rhinopristiformes": SKATE_ORDER,
    "torpediniformes": SKATE_ORDER,
}

# Checklist column for each taxonomic rank at which a flow can be reported, most specific first.
RANK_COLUMNS = {
    "species": "sciname",
    "genus": "genus",
    "family": "family",
    "order": "taxon_order",
    "superorder": "superorder",
    "class": "taxon_class",
}

# Default taxonomic ranks processed by the species split.
SPLIT_RANKS = ("species", "genus", "family", "order", "class")

# The default ranks plus a shorter and a longer variant, for sensitivity analysis.
RANK_LISTS = {
    "to_family": ("species", "genus", "family"),
    "standard": SPLIT_RANKS,
    "with_superorder": ("species", "genus", "family", "order", "superorder", "class"),
}

# Extinction-risk categories and their scores. Species rated "VU" or higher are threatened.
RISK_SCORES = {"LC": 0, "NT": 1, "VU": 2, "EN": 3, "CR": 4}
THREATENED_SCORE = RISK_SCORES["VU"]


def validate_ranks(ranks: Sequence[str]) -> None:
    """Raise ``ValueError`` unless ``ranks`` are known, unique and start with species."""
    if list(ranks[:1]) != ["species"] or len(RANK_COLUMNS.keys() & set(ranks)) != len(
        ranks
    ):
        raise ValueError(
            f"ranks must start at species and be among {', '.join(RANK_COLUMNS)}"
        )


@dataclass(frozen=True)
class SplitSettings:
    """Species split settings: period, minimum tonnes per flow and landings record, ordered ranks."""

    period: Period = SPLIT_PERIOD
    min_flow_t: float = 1.0
    min_landings_t: float = 0.1
    ranks: tuple[str, ...] = SPLIT_RANKS

    def __post_init__(self) -> None:
        validate_ranks(self.ranks)
        if not (self.min_flow_t > 0 and self.min_landings_t > 0):
            raise ValueError("the thresholds of the species split must be positive")


DEFAULT_SPLIT = SplitSettings()
