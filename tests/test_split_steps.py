from dataclasses import replace

import pytest

from tests.support import assert_same_rows, create_df, collect_rows
from tests.test_species_split import (
    FLOWS,
    LANDINGS,
    ONE_YEAR_SETTINGS,
    create_checklist,
)
from tradeflow import schemas
from tradeflow.columns import NAME, REPORTED_NAME, SOURCE, TONNES
from tradeflow.operators.species_split import SpeciesSplit
from tradeflow.operators.split_steps import (
    allocate_rank,
    debit_ledger,
    flows_at_rank,
    open_ledger,
)
from tradeflow.plans.inputs import Study
from tradeflow.runtime.scratch import materialize
from tradeflow.study import RANK_LISTS, SplitSettings


@pytest.mark.parametrize(
    "ranks", [("species",), RANK_LISTS["standard"], RANK_LISTS["with_superorder"]]
)
def test_chained_steps_match_single_pass_split(spark, odd_release, ranks):
    study = Study(spark, odd_release)
    checklist_df = study.checklist()
    settings = SplitSettings(ranks=ranks)
    single_pass = SpeciesSplit.run(
        study.extract(), study["landings"], checklist_df, settings
    )
    ledger_df = open_ledger(study.landing_lines(), checklist_df)
    allocated_rows = []
    for rank in ranks:
        allocations_df = allocate_rank(
            flows_at_rank(single_pass.mean_flows, checklist_df, rank), ledger_df, rank
        )
        allocations_df = materialize(allocations_df, "pieces")
        ledger_df = materialize(debit_ledger(ledger_df, allocations_df), "ledger")
        allocated_rows += collect_rows(allocations_df)
    assert_same_rows(allocated_rows, single_pass.allocated())
    assert_same_rows(
        ledger_df.select(SOURCE, NAME, "balance_t"),
        single_pass.ledger.closing_balances(),
    )


def test_allocate_rank_and_debit_ledger_accept_custom_ledger(spark):
    ledger_df = create_df(
        spark,
        f"{SOURCE} string, {NAME} string, genus string, balance_t double",
        [(None, "g a", "g", 30.0), (None, "g b", "g", 10.0), ("AAA", "g a", "g", 1.0)],
    )
    flows = [(None, "g", 8.0), (None, "h", 5.0), ("AAA", "g", 2.0)]
    flows = create_df(spark, f"{SOURCE} string, {NAME} string, {TONNES} double", flows)
    allocations_df = allocate_rank(flows, ledger_df, "genus", keep_unallocated=True)
    allocated_rows = [
        (None, "g", "g a", 6),
        (None, "g", "g b", 2),
        ("AAA", "g", "g a", 2),
    ]
    assert_same_rows(
        allocations_df.select(SOURCE, REPORTED_NAME, NAME, TONNES),
        [*allocated_rows, (None, "h", None, 5)],
    )
    assert_same_rows(
        debit_ledger(ledger_df, allocations_df),
        [(None, "g a", "g", 24, 6), (None, "g b", "g", 8, 2)],
    )


def test_split_up_to_family_leaves_coarser_flows_unranked(spark):
    input_dfs = create_df(spark, schemas.FLOWS, FLOWS), create_df(
        spark, schemas.LANDINGS, LANDINGS
    )
    settings = replace(ONE_YEAR_SETTINGS, ranks=RANK_LISTS["to_family"])
    totals_df = SpeciesSplit.run(
        *input_dfs, create_checklist(spark), settings
    ).ledger.control_totals()
    stage_balances = {"opening": 212, "species": 167, "genus": 127, "family": 87}
    ledger_rows = [
        (f"ledger_{stage}", tonnes) for stage, tonnes in stage_balances.items()
    ]
    assert_same_rows(
        totals_df, [*ledger_rows, ("to_disaggregate", 159), ("unranked", 75)]
    )


@pytest.mark.parametrize(
    "ranks", [(), ("genus",), ("species", "tribe"), ("species", "species")]
)
def test_rejects_invalid_ranks(ranks):
    with pytest.raises(ValueError, match="ranks must"):
        SplitSettings(ranks=ranks)
