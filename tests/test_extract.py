import pytest

from tests.support import assert_same_rows, make_flow, create_df
from tradeflow import schemas
from tradeflow.functions.years import in_series
from tradeflow.operators.cohorts import named_cohort
from tradeflow.operators.extract import extract_flows
from tradeflow.study import EditionWindow


def test_in_series_selects_one_edition_per_year(spark):
    included = [
        ("HS96", 1990),
        ("HS96", 2003),
        ("HS02", 2004),
        ("HS02", 2009),
        ("HS07", 2010),
    ]
    included += [
        ("HS07", 2012),
        ("HS12", 2013),
        ("HS12", 2020),
        ("HS17", 2021),
        ("HS17", 2023),
    ]
    excluded = [
        ("HS96", 2004),
        ("HS02", 2003),
        ("HS12", 2012),
        ("HS17", 2020),
        ("HS17", 2024),
    ]
    df = create_df(
        spark,
        "hs_version string, year int",
        [*included, *excluded, (None, 2000), ("HS96", None)],
    )
    assert_same_rows(df.where(in_series()), included)


def test_in_series_rejects_overlapping_windows():
    with pytest.raises(ValueError, match="counted twice"):
        in_series(
            [EditionWindow("HS02", 2003, 2009), EditionWindow("HS96", None, 2003)]
        )


def test_extract_preserves_duplicate_flows_and_ignores_duplicate_cohort_names(spark):
    included = [
        make_flow(),
        make_flow(),
        make_flow(tonnes=None),
        make_flow(source=None, tonnes=-1),
    ]
    excluded = [
        make_flow(name="G1 a"),
        make_flow(name="g1 a "),
        make_flow(name=None),
        make_flow(end_use="fishmeal"),
    ]
    flows_df = create_df(spark, schemas.FLOWS, included + excluded)
    assert_same_rows(
        extract_flows(flows_df, named_cohort(spark, ["g1 a", "g1 a"])), included
    )
