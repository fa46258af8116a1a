import random
from collections import defaultdict
from fractions import Fraction

import pytest

from tests.support import assert_same_rows, make_flow, create_df, get_physical_plan
from tradeflow import schemas
from tradeflow.columns import (
    CONSUMER,
    NAME,
    PROVENANCE,
    RANK,
    REPORTED_NAME,
    SOURCE,
    TONNES,
)
from tradeflow.operators.leftovers import reallocate_upward
from tradeflow.operators.species_split import LATENT, SpeciesSplit
from tradeflow.operators.taxonomy import normalize_taxonomy
from tradeflow.plans.inputs import Study
from tradeflow.study import Period, SplitSettings

ONE_YEAR_SETTINGS = SplitSettings(Period(2015, 2015))

TAXONOMY = [
    ("G1 a", "G1", "F1", "O1", "U", "C1"),
    ("G1 b", "G1", "F1", "O1", "U", "C1"),
    ("G2 c", "G2", "F1", "O1", "U", "C1"),
    ("G3 d", "G3", "F2", "Rajiformes", "U", "C1"),
    ("G4 e", "G4", "F3", "Myliobatiformes", "U", "C1"),
    ("G5 f", "G5", "F4", "O1", "U", "C1"),
]
LANDINGS = [
    ("AAA", "G1 a", 100.0),
    ("AAA", "G1 b", 20.0),
    ("AAA", "G2 c", 40.0),
    ("AAA", "G3 d", 30.0),
    ("AAA", "G4 e", 10.0),
    ("AAA", "G5 f", 5.0),
    ("AAA", "Zz z", 7.0),
    ("BBB", "G1 a", 0.05),
]
FLOWS = [
    make_flow("AAA", "g1 a", 40),
    make_flow("AAA", "g5 f", 8),
    make_flow("AAA", "g1", 40),
    make_flow("AAA", "g5", 6),
    make_flow("AAA", "f1", 40),
    make_flow("AAA", "rajiformes", 60),
    make_flow("AAA", "c1", 8),
    make_flow("AAA", "myliobatiformes", 3),
    make_flow("BBB", "g1", 2),
    make_flow("unknown", "c1", 4),
]


def create_checklist(spark, taxonomy=TAXONOMY):
    return normalize_taxonomy(create_df(spark, schemas.TAXONOMY, taxonomy))


def run_split(spark, flows, landings, taxonomy=TAXONOMY):
    input_dfs = create_df(spark, schemas.FLOWS, flows), create_df(
        spark, schemas.LANDINGS, landings
    )
    return SpeciesSplit.run(
        *input_dfs, create_checklist(spark, taxonomy), ONE_YEAR_SETTINGS
    )


@pytest.fixture(scope="module")
def worked_example(spark):
    return run_split(spark, FLOWS, LANDINGS)


def test_allocates_each_rank_by_balances_remaining_after_finer_ranks(worked_example):
    assert_same_rows(
        worked_example.allocated().select(REPORTED_NAME, NAME, TONNES),
        [
            ("g1 a", "g1 a", 40),
            ("g5 f", "g5 f", 8),
            ("g1", "g1 a", 30),
            ("g1", "g1 b", 10),
            ("f1", "g1 a", 15),
            ("f1", "g1 b", 5),
            ("f1", "g2 c", 20),
            ("rajiformes", "g3 d", 45),
            ("rajiformes", "g4 e", 15),
            ("c1", "g1 a", 3),
            ("c1", "g1 b", 1),
            ("c1", "g2 c", 4),
        ],
    )


def test_flows_without_balance_are_unallocated(worked_example):
    assert_same_rows(
        worked_example.unallocated().select(SOURCE, NAME, RANK, TONNES),
        [
            ("AAA", "g5", "genus", 6),
            ("BBB", "g1", "genus", 2),
            ("unknown", "c1", "class", 4),
        ],
    )


def test_latent_landings_become_domestic_flows(worked_example):
    latent_tonnes = {"g1 a": 12, "g1 b": 4, "g2 c": 16, "zz z": 7}
    assert_same_rows(
        worked_example.resolved().where(f"{PROVENANCE} = '{LATENT}'"),
        [
            ("AAA", None, "AAA", "domestic", name, t, LATENT)
            for name, t in latent_tonnes.items()
        ],
    )


def test_control_totals_report_ledger_balance_at_each_stage(worked_example):
    stage_balances = zip(
        worked_example.ledger.stages, [212, 167, 127, 87, 47, 39], strict=True
    )
    assert_same_rows(
        worked_example.ledger.control_totals(),
        [
            *((f"ledger_{stage}", t) for stage, t in stage_balances),
            ("to_disaggregate", 159),
            ("unranked", 3),
        ],
    )


def test_reconciliation_returns_null_for_missing_side(worked_example):
    assert_same_rows(
        worked_example.ledger.reconciliation(),
        [("AAA", 205, 212, 7), ("BBB", 2, None, None), ("unknown", 4, None, None)],
    )


def test_reallocates_unallocated_flows_to_nearest_taxon_with_opening_landings(spark):
    flows = [
        make_flow("AAA", "g2", 10),
        make_flow("AAA", "f2", 5),
        make_flow("BBB", "g1", 2),
    ]
    split = run_split(
        spark, flows, [("AAA", "G1 a", 3.0), ("AAA", "G1 b", 1.0), ("AAA", "G5 f", 1.0)]
    )
    assert_same_rows(
        reallocate_upward(split.ledger, create_checklist(spark)),
        [
            ("AAA", "g2", "genus", "family", "g1 a", 7.5),
            ("AAA", "g2", "genus", "family", "g1 b", 2.5),
            ("AAA", "f2", "family", "class", "g1 a", 3),
            ("AAA", "f2", "family", "class", "g1 b", 1),
            ("AAA", "f2", "family", "class", "g5 f", 1),
            ("BBB", "g1", "genus", None, None, 2),
        ],
    )


def test_allocation_ignores_floating_point_residuals(spark):
    flows = [make_flow("AAA", "g1", 49), make_flow("AAA", "f1", 10)]
    split = run_split(spark, flows, [("AAA", "G1 a", 1.0), ("AAA", "G1 b", 48.0)])
    assert_same_rows(split.resolved().select(NAME, TONNES), [("g1 a", 1), ("g1 b", 48)])


def compute_exact_split(flows, landings, taxonomy):
    """Compute the reference species split one flow at a time, using exact arithmetic."""
    lineages = [
        (species, genus, family, order, cls)
        for species, genus, family, order, _, cls in taxonomy
    ]
    balances = defaultdict(Fraction)
    for source, species, tonnes in landings:
        balances[source, species] += Fraction(tonnes)
    rows = []
    for level in range(5):
        allocations = []
        for source, consumer, name, tonnes in flows:
            member_species = [
                lineage[0] for lineage in lineages if lineage[level] == name
            ]
            weights = {
                s: balances.get((source, s), 0) if level else 1 for s in member_species
            }
            total_weight = sum(weights.values())
            allocations += [
                (source, consumer, s, Fraction(tonnes) * w / total_weight)
                for s, w in weights.items()
                if w
            ]
        for source, _, species, tonnes in allocations:
            balances[source, species] = balances.get((source, species), 0) - tonnes
        balances = {key: balance for key, balance in balances.items() if balance > 0}
        rows += allocations
    rows += [
        (source, source, species, balance)
        for (source, species), balance in balances.items()
    ]
    return [(*row[:3], float(row[3])) for row in rows]


@pytest.mark.parametrize("broadcast", [True, False])
def test_split_matches_exact_reference_on_random_inputs(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(broadcast)
    taxon_choices = (
        ["g1", "g2", "s0", "x", None],
        ["f1", "f2", "x", None],
        ["o1", None],
        ["u"],
        ["c", None],
    )
    taxonomy = [(f"s{n}", *map(rng.choice, taxon_choices)) for n in range(12)]
    names = sorted({name for row in taxonomy for name in row if name})
    sources = [None, *(f"S{n}" for n in range(150))]
    flows = [
        (source, consumer, name, rng.randint(1, 9))
        for source in sources
        for consumer in ("X", None)
        for name in rng.sample(names, 5)
    ]
    landings = [
        (rng.choice(sources), rng.choice(names), float(rng.randint(1, 9)))
        for _ in range(2000)
    ]
    split = run_split(
        spark,
        [make_flow(s, n, t, consumer=c) for s, c, n, t in flows],
        landings,
        taxonomy,
    )
    resolved_df = split.resolved().select(SOURCE, CONSUMER, NAME, TONNES)
    assert ("Broadcast" in get_physical_plan(resolved_df)) == broadcast
    assert_same_rows(resolved_df, compute_exact_split(flows, landings, taxonomy))


def test_source_totals_reconcile_when_names_appear_at_two_ranks(spark, odd_release):
    source_totals = Study(spark, odd_release).ledger().source_totals().collect()
    assert any(row.recounted_t > 0 for row in source_totals)
    for row in source_totals:
        accounted_tonnes = row.allocated_t + row.unallocated_t + row.unranked_t
        assert row.flow_t + row.recounted_t == pytest.approx(accounted_tonnes)
        assert row.latent_t <= row.landings_t


def test_thresholds_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        SplitSettings(min_landings_t=0)
