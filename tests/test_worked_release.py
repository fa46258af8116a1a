"""Test named queries against manually calculated results on a small synthetic release.

Over 2012-2019, AAA has mean flows of 10 t of "g a", 4 t of its genus and 0.5 t of "g b". Its
landings of the two species are 40 t and 10 t, so the genus flow is allocated 3:1, leaving latent
landings of 27 t and 9 t.
"""

import datetime
from itertools import product

import pytest

from tests.support import assert_same_rows, make_flow, collect_rows, write_release
from tradeflow.columns import TONNES
from tradeflow.plans import flow_drilldowns, releases, species, split, trade

REVISED_AT = datetime.datetime(2025, 11, 1, tzinfo=datetime.timezone.utc)
LATENT_PROVENANCE = "added from latent landings"

DOMESTIC_FLOW = make_flow(
    "AAA", "g a", 80, exporter=None, consumer="AAA", channel="domestic"
)
GENUS_FLOW = make_flow("AAA", "g", 32, consumer="BBB", customs_name="g b")
REEXPORT_FLOW = make_flow(
    "AAA", "g b", 4, year=2016, exporter="BBB", channel="foreign step 2"
)
FLOW_WITHOUT_LANDINGS = make_flow("BBB", "g", 16, exporter="BBB")
OTHER_EDITION_FLOW = make_flow("AAA", "g a", 64, edition="HS07")

EXPECTED = {
    releases.splice_coverage: [
        (2015, "HS12", 3, 128, True, 1),
        (2015, "HS07", 1, 64, False, 0.5),
        (2016, "HS12", 1, 4, True, 1),
    ],
    releases.production_reconciliation: [
        ("AAA", 2015, 224, 112, 50),
        ("AAA", 2016, None, 4, None),
        ("BBB", 2015, 0, 16, None),
        ("CCC", 2015, 7, None, None),
    ],
    releases.repeated_reference_keys: [
        ("taxonomy", "g a", 2, False),
        ("risk_status", "g a", 2, True),
    ],
    releases.release_changes: [
        (2015, "AAA", 1, 1, 0, 80, 13),
        (2015, "BBB", 0, 0, 1, 16, 0),
    ],
    releases.approx_route_counts: [
        ("HS12", 2015, 3, 3, 2),
        ("HS07", 2015, 1, 1, 1),
        ("HS12", 2016, 1, 1, 1),
    ],
    trade.country_supply_balance: [
        (2015, "AAA", 80, 32, 0, 0, 0),
        (2015, "BBB", 0, 16, 32, 0, 100),
        (2015, "CCC", 0, 0, 16, 0, 100),
        (2016, "AAA", 0, 4, 0, 0, None),
        (2016, "BBB", 0, 0, 0, 4, None),
        (2016, "CCC", 0, 0, 4, 0, 100),
    ],
    split.reporting_resolution: [
        (2015, "AAA", "species", 80, 500 / 7),
        (2015, "AAA", "genus", 32, 200 / 7),
        (2015, "BBB", "genus", 16, 100),
        (2016, "AAA", "species", 4, 100),
    ],
    split.resolve_annual_flows: [
        (2015, "AAA", "AAA", "g a", True, 80),
        (2015, "AAA", "BBB", "g a", True, 24),
        (2015, "AAA", "BBB", "g b", True, 8),
        (2015, "BBB", "CCC", "g", False, 16),
        (2016, "AAA", "CCC", "g b", True, 4),
    ],
    split.allocation_sensitivity: [
        (0.1, 0.1, "AAA", 14.5, 0, 36),
        (0.1, 1, "AAA", 14.5, 0, 35.5),
        (1, 0.1, "AAA", 14, 0, 36.5),
        (1, 1, "AAA", 14, 0, 36),
        (10, 0.1, "AAA", 10, 0, 40.5),
        (10, 1, "AAA", 10, 0, 40),
        *((*thresholds, "BBB", 0, 2, 0) for thresholds in product((0.1, 1), repeat=2)),
    ],
    split.unmatched_names: [("landings", "g aa", 0.5, 1, "g a")],
    species.annual_risk_index: [
        (2015, "AAA", 80, 80, 3, 100),
        (2015, "BBB", 32, 24, 3, 100),
        (2015, "CCC", 16, 0, None, None),
        (2016, "CCC", 4, 0, None, None),
    ],
    species.species_without_status: [
        ("g b", "unscored", "DD", 10, 1),
        ("g aa", "unlisted", None, 0.5, 1),
    ],
    species.risk_index_all_species: [
        ("AAA", 3, 40, 10.5, 3, 37, 9.5),
        ("BBB", None, 0, 0, 3, 3, 1),
    ],
    species.hidden_threatened_trade: [("BBB", "g", "genus", 4, 3, 1, 1, "g a")],
    species.cluster_producers: [("AAA", 50, 1, 0)],
    species.league_tables: [
        ("species", "g a", "domestic", 37, 40, 1),
        ("species", "g a", "foreign step 1", 3, 40, 1),
        ("species", "g b", "domestic", 9, 10, 2),
        ("species", "g b", "foreign step 1", 1, 10, 2),
        ("species", "g aa", "domestic", 0.5, 0.5, 3),
        ("producers", "AAA", "domestic", 46.5, 50.5, 1),
        ("producers", "AAA", "foreign step 1", 4, 50.5, 1),
        ("provenance", "AAA", "disaggregated", 14, 50.5, 1),
        ("provenance", "AAA", LATENT_PROVENANCE, 36.5, 50.5, 1),
        ("consumers", "AAA", "domestic", 46.5, 46.5, 1),
        ("consumers", "BBB", "foreign step 1", 4, 4, 2),
        ("exporters", "AAA", "foreign step 1", 4, 4, 1),
        ("producers_unresolved", "AAA", "domestic", 80, 116, 1),
        ("producers_unresolved", "AAA", "foreign step 1", 32, 116, 1),
        ("producers_unresolved", "AAA", "foreign step 2", 4, 116, 1),
        ("producers_unresolved", "BBB", "foreign step 1", 16, 16, 2),
    ],
}

TAXA = [
    (name, "a skate" if name == "g b" else None, None, None, "chondrichthyes")
    for name in ("g", "g a", "g b")
]
TAXONOMY = [(name, "G", "F", "O", "U", "C") for name in ("G a", "g A", "G b")]


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    return write_release(
        tmp_path_factory.mktemp("worked"),
        flows=[
            DOMESTIC_FLOW,
            GENUS_FLOW,
            REEXPORT_FLOW,
            FLOW_WITHOUT_LANDINGS,
            OTHER_EDITION_FLOW,
        ],
        taxa=TAXA,
        taxonomy=TAXONOMY,
        landings=[("AAA", "G a", 40.0), ("AAA", "G b", 10.0), ("AAA", "G aa", 0.5)],
        production=[
            (country, "g", 2015, None, None, tonnes)
            for country, tonnes in (("AAA", 224.0), ("BBB", None), ("CCC", 7.0))
        ],
        risk_status=[(1, "G a", "LC"), (2, "G A", "EN"), (3, "G b", "DD")],
        flow_revisions=[
            (1, REVISED_AT, REVISED_AT, "delete", *DOMESTIC_FLOW),
            (2, REVISED_AT, REVISED_AT, "upsert", *DOMESTIC_FLOW[:9], 8.0, None),
            (3, REVISED_AT, REVISED_AT, "upsert", *make_flow("AAA", "g b", 5)),
            (4, REVISED_AT, REVISED_AT, "delete", *FLOW_WITHOUT_LANDINGS),
            (5, REVISED_AT, REVISED_AT, "delete", *make_flow("BBB", "g b")),
            (6, REVISED_AT, REVISED_AT, "delete", *OTHER_EDITION_FLOW),
        ],
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, worked, query):
    assert_same_rows(query(spark, worked), EXPECTED[query])


def test_approx_quantiles_return_values_observed_in_group(spark, worked):
    quantiles_df = releases.approx_flow_quantiles(spark, worked).where("n_rows = 2")
    assert_same_rows(
        quantiles_df.select("pct", "tonnes"),
        [(1, 16), (10, 16), (50, 16), (90, 32), (99, 32)],
    )


def test_source_without_landings_uses_species_mix_from_other_sources(spark, worked):
    mix_df = split.learn_species_mix(spark, worked).select(
        "sciname", "n_donors", "tonnes"
    )
    assert_same_rows(mix_df, [("g a", 1, 1.5), ("g b", 1, 0.5)])


def test_species_mix_accuracy_equals_overlap_with_other_sources(spark, tmp_path):
    landings = [
        ("AAA", "G a", 9.0),
        ("AAA", "G b", 1.0),
        ("BBB", "G a", 8.0),
        ("BBB", "G b", 2.0),
    ]
    release_dir = write_release(
        tmp_path, taxa=TAXA, taxonomy=TAXONOMY, landings=landings
    )
    expected = [(rank, 2, 0.9, 0.65) for rank in ("genus", "family", "order", "class")]
    assert_same_rows(split.species_mix_accuracy(spark, release_dir), expected)


def test_risk_prediction_outperforms_mean_baseline(spark, small_release):
    rows = collect_rows(species.predict_missing_status(spark, small_release))
    labeled_rows = [
        (score, predicted) for _, score, predicted in rows if score is not None
    ]
    mean_score = sum(score for score, _ in labeled_rows) / len(labeled_rows)
    squared_error = sum((score - predicted) ** 2 for score, predicted in labeled_rows)
    assert squared_error <= 0.8 * sum(
        (score - mean_score) ** 2 for score, _ in labeled_rows
    )
    assert all(0 <= predicted <= 4 for *_, predicted in rows)


def test_skate_cohort_totals_use_customs_name(spark, worked):
    totals_df = flow_drilldowns.cohort_totals(spark, worked).where("cohort = 'skates'")
    flows_df = releases.case_study_flows(spark, worked).where("cohort = 'skates'")
    assert (
        totals_df.first().tonnes == sum(row[TONNES] for row in flows_df.collect()) == 36
    )


def test_channel_columns_sum_to_extract_total(spark, odd_release):
    pivoted_rows = flow_drilldowns.consumption_by_channel(spark, odd_release).collect()
    channel_tonnes = [tonnes for row in pivoted_rows for tonnes in row[1:]]
    total = flow_drilldowns.extract_totals(spark, odd_release).first().tonnes
    assert sum(filter(None, channel_tonnes)) == pytest.approx(total)


def test_pivot_distinguishes_missing_rows_from_null_values(spark, tmp_path):
    flows = [
        make_flow("ECU", "g", None, channel="domestic"),
        make_flow("BRA", "g", None),
        make_flow("BRA", "g", 2),
        make_flow(None, "g", 3, channel=None),
        make_flow("ecu", "g", 4, channel="unassigned"),
    ]
    release_dir = write_release(tmp_path, flows=flows, taxa=TAXA)
    by_channel_df = flow_drilldowns.consumption_by_channel(spark, release_dir)
    assert_same_rows(by_channel_df, [("CCC", None, 2, 0, 7)])
    assert_same_rows(
        trade.consumption_by_origin(spark, release_dir),
        [(2015, "CCC", None, None, *[0] * 8, 7)],
    )


def test_spells_and_turnover_follow_calendar_years(spark, tmp_path):
    supplies = [(2013, "AAA", 1), (2014, "AAA", 1), (2014, "BBB", 3)]
    supplies += [(2015, "AAA", 0), (2017, "AAA", 5)]
    flows = [
        make_flow(source, "g", tonnes, year=year) for year, source, tonnes in supplies
    ]
    release_dir = write_release(tmp_path, flows=flows, taxa=TAXA)
    assert_same_rows(
        trade.trade_route_spells(spark, release_dir),
        [
            ("AAA", "CCC", "g", 2013, 2014, 2, None, True),
            ("AAA", "CCC", "g", 2017, 2017, 5, 2, False),
            ("BBB", "CCC", "g", 2014, 2014, 3, None, False),
        ],
    )
    assert_same_rows(
        trade.supply_turnover(spark, release_dir)
        .where("mix = 'producers'")
        .drop("mix"),
        [
            ("CCC", 2013, 1, 1, 1, None),
            ("CCC", 2014, 4, 2, 0.625, 0.75),
            ("CCC", 2017, 5, 1, 1, None),
        ],
    )


def test_connected_markets_require_one_tonne_per_year_summed_over_both_directions(
    spark, tmp_path
):
    pairs = [
        ("AAA", "BBB"),
        ("BBB", "AAA"),
        ("BBB", "CCC"),
        ("AAA", "unknown"),
        ("AAA", "AAA"),
    ]
    flows = [make_flow(source, "g", 8, consumer=consumer) for source, consumer in pairs]
    flows += [
        make_flow("DDD", "g a", 8, consumer="BBB"),
        make_flow("EEE", "g a", 80, channel="domestic"),
    ]
    landings = [
        (source, name, 50.0) for source in ("AAA", "BBB") for name in ("G a", "G b")
    ]
    release_dir = write_release(
        tmp_path, flows=flows, taxa=TAXA, taxonomy=TAXONOMY, landings=landings
    )
    expected = [("g a", country, "AAA", 3) for country in ("AAA", "BBB", "DDD")]
    expected += [("g b", country, "AAA", 2) for country in ("AAA", "BBB")]
    assert_same_rows(species.connected_markets(spark, release_dir), expected)


def test_validation_writes_invalid_rows_and_failed_rules_for_review(
    spark, tmp_path, workspace
):
    valid_flow = make_flow(name="g", tonnes=2)
    null_name_flow = make_flow(name=None, tonnes=3, year=1995)
    unmatched_flow = make_flow("ZZZ", "x", -1, exporter=None)
    null_tonnes_flow = make_flow("unknown", "g", None, channel="unassigned")
    release_dir = write_release(
        tmp_path / "release",
        flows=[
            valid_flow,
            valid_flow,
            valid_flow,
            null_name_flow,
            unmatched_flow,
            null_tonnes_flow,
            DOMESTIC_FLOW,
        ],
        taxa=TAXA,
        countries=[("AAA", "A"), ("CCC", "C")],
    )
    assert_same_rows(
        releases.validate_flows(spark, release_dir, workspace.folder),
        [
            ("missing_label", 1, 3),
            ("year_range", 1, 3),
            ("channel", 1, 0),
            ("exporter", 1, -1),
            ("country", 1, -1),
            ("taxon", 1, -1),
            ("tonnes", 2, -1),
            ("repeat", 2, 4),
        ],
    )
    assert_same_rows(
        spark.read.parquet(workspace.path("flows_to_review")),
        [
            (*valid_flow, 3, ["repeat"]),
            (*null_name_flow, 1, ["missing_label", "year_range"]),
            (*unmatched_flow, 1, ["exporter", "country", "taxon", "tonnes"]),
            (*null_tonnes_flow, 1, ["channel", "tonnes"]),
        ],
    )
