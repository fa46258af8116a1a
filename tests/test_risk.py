import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support import assert_same_rows, create_df, write_release
from tradeflow import schemas
from tradeflow.columns import CONSUMER, NAME, SOURCE, TONNES
from tradeflow.operators import risk
from tradeflow.operators.risk_model import predict_scores
from tradeflow.plans.inputs import Study


@pytest.fixture(scope="module")
def assessed(spark):
    statuses = [
        (1, "A", "LC"),
        (2, "B", "LC"),
        (3, "b", "CR"),
        (4, "D", "EN"),
        (5, "E", "VU"),
        (6, "F", "DD"),
    ]
    rows = [
        ("AAA", "BBB", "a", 30.0),
        ("AAA", "BBB", "b", 10.0),
        ("AAA", "AAA", "c", 50.0),
        ("BBB", "BBB", "d", 10.0),
        ("CCC", "CCC", "e", 5.0),
        ("CCC", "CCC", "f", 5.0),
    ]
    resolved_df = create_df(
        spark,
        f"{SOURCE} string, {CONSUMER} string, {NAME} string, {TONNES} double",
        rows,
    )
    return risk.assessed_flows(
        resolved_df, risk.score_status(create_df(spark, schemas.RISK_STATUS, statuses))
    )


def test_risk_index_is_null_for_unscored_status_but_ignores_unlisted_species(assessed):
    assert_same_rows(
        risk.risk_comparison(assessed),
        [
            ("AAA", 1, 40, None, None),
            ("BBB", 3, 10, 1.4, 50),
            ("CCC", None, 10, None, 10),
        ],
    )


def test_risk_index_can_skip_unscored_flows(assessed):
    index_df = risk.risk_index(assessed, [SOURCE], skip_unscored=True)
    assert_same_rows(index_df, [("AAA", 1, 40), ("BBB", 3, 10), ("CCC", 2, 5)])


def collect_predictions(study, scores_df):
    predictions_df = predict_scores(study.checklist(), scores_df, study.landing_lines())
    return predictions_df.toPandas().set_index(NAME).sort_index()


@pytest.fixture(scope="module")
def study(spark, medium_release):
    return Study(spark, medium_release)


@pytest.fixture(scope="module")
def predicted(study):
    return collect_predictions(study, study.scores())


def test_held_out_predictions_outperform_mean_baseline(predicted):
    scored = predicted.dropna(subset="rl_score")
    assert predicted.predicted_score.between(0, 4).all()
    assert np.mean((scored.predicted_score - scored.rl_score) ** 2) < 0.6 * np.var(
        scored.rl_score
    )


def test_predictions_have_no_target_leakage(study, predicted):
    species = predicted[predicted.rl_score == 0].index[0]
    perturbed_score = when(col("species") == species, 4).otherwise(col("rl_score"))
    new_predictions = collect_predictions(
        study, study.scores().withColumn("rl_score", perturbed_score)
    )
    delta = new_predictions.predicted_score - predicted.predicted_score
    assert delta[species] == 0
    assert delta.max() > 0.05


def test_prediction_defaults_to_scale_midpoint_without_other_scores(spark, tmp_path):
    taxonomy = [("A a", "A", None, None, None, None)]
    single_species_study = Study(
        spark,
        write_release(tmp_path, taxonomy=taxonomy, risk_status=[(1, "A a", "CR")]),
    )
    assert collect_predictions(
        single_species_study, single_species_study.scores()
    ).predicted_score.tolist() == [2]
