import pytest

from tests.support import assert_same_rows, make_flow, create_df
from tradeflow import schemas
from tradeflow.operators import shares


@pytest.fixture(scope="module")
def sparse_years(spark):
    rows = [
        make_flow("AAA", tonnes=120, year=2013, channel="domestic"),
        make_flow("AAA", tonnes=60, year=2013),
        make_flow("AAA", tonnes=20, year=2013, channel="foreign step 2"),
        make_flow("AAA", tonnes=20, year=2014, channel="domestic"),
        make_flow("BBB", tonnes=22, year=2013, channel="domestic"),
        make_flow("CCC", tonnes=0, year=2013),
    ]
    return create_df(spark, schemas.FLOWS, rows)


def test_channel_shares_omit_missing_channels_and_are_null_for_zero_total(sparse_years):
    assert_same_rows(
        shares.channel_shares(sparse_years),
        [
            (2013, "AAA", "domestic", 120, 60),
            (2013, "AAA", "foreign", 80, 40),
            (2014, "AAA", "domestic", 20, 100),
            (2013, "BBB", "domestic", 22, 100),
            (2013, "CCC", "foreign", 0, None),
        ],
    )


def test_period_means_treat_missing_years_as_zero(sparse_years):
    expected = [("AAA", 40 / 11, 20, 80 / 11), ("CCC", None, 0, 0)]
    assert_same_rows(shares.period_summary(sparse_years), expected)


def test_export_panel_includes_only_years_with_foreign_flows(sparse_years):
    expected = [(2013, "AAA", 40, 200, 80), (2013, "CCC", None, 0, 0)]
    assert_same_rows(shares.export_panel(sparse_years), expected)


def test_null_mean_share_ranks_last(spark, sparse_years):
    countries_df = create_df(
        spark, schemas.COUNTRIES, [("AAA", "Zed"), ("CCC", "Alpha")]
    )
    ranking_df = shares.share_ranking(sparse_years, countries_df)
    expected = [("Zed", 40 / 28, 1), ("Alpha", None, 2)]
    assert_same_rows(
        ranking_df.select("country_name", "share_ave", "position"), expected
    )


def test_null_quantity_propagates_to_all_shares_in_same_year(spark):
    rows = [
        make_flow(tonnes=5),
        make_flow(tonnes=None, channel=None),
        make_flow(tonnes=3, channel=None),
    ]
    result_df = shares.channel_shares(create_df(spark, schemas.FLOWS, rows))
    assert_same_rows(
        result_df, [(2015, "AAA", "foreign", 5, None), (2015, "AAA", None, None, None)]
    )


def test_share_slopes_require_at_least_five_years(spark):
    rows = [
        make_flow(source, tonnes=tonnes, year=2013 + offset, channel=channel)
        for source, n_years in (("AAA", 5), ("BBB", 4))
        for offset in range(n_years)
        for channel, tonnes in (
            ("foreign step 1", 10 * offset),
            ("domestic", 100 - 10 * offset),
        )
    ]
    slopes_df = shares.share_slopes(create_df(spark, schemas.FLOWS, rows))
    assert_same_rows(slopes_df, [("AAA", "g1 a", 5, 20, 10)])
