from tests.support import assert_same_rows
from tradeflow.columns import CONSUMER, SOURCE, TONNES
from tradeflow.plans.inputs import Study
from tradeflow.plans.split import rake_flows_to_landings


def test_raking_matches_pandas_reference(spark, odd_release):
    study = Study(spark, odd_release)
    flow_matrix = (
        study.mean_flows().toPandas().pivot_table(TONNES, SOURCE, CONSUMER, "sum")
    )
    row_targets = study.landing_lines().toPandas().groupby(SOURCE).landings.sum()
    seed_matrix, row_targets = flow_matrix.align(row_targets, join="inner", axis=0)
    column_targets = seed_matrix.sum() / seed_matrix.sum().sum() * row_targets.sum()
    raked = seed_matrix
    for _ in range(25):
        raked = raked * column_targets / raked.sum()
        raked = raked.mul(row_targets / raked.sum(axis=1), axis=0)
    expected = [
        (*cell, tonnes, float(raked.loc[cell]))
        for cell, tonnes in seed_matrix.stack().items()
    ]
    assert len(seed_matrix) < len(flow_matrix)
    assert_same_rows(rake_flows_to_landings(spark, odd_release), expected)
