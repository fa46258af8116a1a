import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tests.support import assert_same_rows
from tradeflow.columns import NAME, RANK, REPORTED_NAME, SOURCE
from tradeflow.operators import leftovers
from tradeflow.operators.taxonomy import COARSE_RANKS
from tradeflow.plans.inputs import Study

TAXON_COLUMNS = [REPORTED_NAME, RANK]


@pytest.fixture(scope="module")
def study(spark, medium_release):
    return Study(spark, medium_release)


@pytest.fixture(scope="module")
def ledger(study):
    return study.ledger().materialized()


def test_species_mix_preserves_coarse_tonnes_for_sources_without_landings(
    spark, odd_release
):
    ledger = Study(spark, odd_release).ledger().materialized()
    allocations_df = leftovers.apply_species_mix(
        ledger, leftovers.learn_species_mix(ledger.proportions())
    )
    coarse_filter = (
        col("is_finest")
        & col(RANK).isin(*COARSE_RANKS)
        & col(SOURCE).isin("ARG", "AUS")
    )
    expected = (
        ledger.accounts.where(coarse_filter).select(SOURCE, NAME, "flow_t").collect()
    )
    assert len(expected) > 5
    assert_same_rows(
        allocations_df.groupBy(SOURCE, REPORTED_NAME).sum("tonnes"), expected
    )
    assert all(
        0 <= row.tonnes_low <= row.tonnes <= row.tonnes_high
        for row in allocations_df.collect()
    )


def test_learned_mix_outperforms_even_split_on_holdout_countries(study, ledger):
    accuracy_rows = leftovers.species_mix_accuracy(
        ledger.proportions(), study.checklist()
    ).collect()
    assert {row[RANK] for row in accuracy_rows} == set(COARSE_RANKS)
    assert all(row.learned_overlap > row.even_overlap for row in accuracy_rows)


def test_accuracy_matches_leave_one_country_out_validation(study, ledger):
    families_df = ledger.proportions().where(col(RANK) == "family")
    overlaps = []
    for _, rows in (
        families_df.fillna({SOURCE: "none"}).toPandas().groupby(REPORTED_NAME)
    ):
        mixes = rows.pivot(index=SOURCE, columns=NAME, values="prop").fillna(0)
        if len(mixes) > 1:
            overlaps += [
                np.minimum(mix, mixes.drop(source).mean()).sum()
                for source, mix in mixes.iterrows()
            ]
    accuracy_df = leftovers.species_mix_accuracy(families_df, study.checklist()).drop(
        "even_overlap"
    )
    assert_same_rows(accuracy_df, [("family", len(overlaps), float(np.mean(overlaps)))])


def test_prediction_intervals_cover_holdout_countries(ledger):
    is_holdout = pmod(F.hash(SOURCE), lit(4)) == 0
    mix = leftovers.learn_species_mix(
        ledger.proportions().where(~is_holdout)
    ).toPandas()
    actuals = (
        ledger.proportions()
        .where(is_holdout)
        .withColumnRenamed("prop", "actual")
        .toPandas()
    )
    cases = (
        actuals[[SOURCE, *TAXON_COLUMNS]]
        .drop_duplicates()
        .merge(mix)
        .merge(actuals, how="left")
    )
    in_interval = (cases.actual.fillna(0) - cases.prop).abs() <= 1.645 * cases.prop_sd
    assert len(cases) > 1000
    assert in_interval.mean() >= 0.9
