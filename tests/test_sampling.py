import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows
from tradeflow.columns import SOURCE, TONNES
from tradeflow.operators.sampling import PROBABILITY, weighted_sample
from tradeflow.plans.inputs import Study
from tradeflow.plans.releases import weighted_flow_sample


def test_weighted_sample_estimates_total_per_producer(spark, medium_release):
    flows_df = Study(spark, medium_release).extract().where(col(TONNES) > 0)
    sample_df = weighted_flow_sample(spark, medium_release)
    assert sample_df.drop(PROBABILITY).exceptAll(flows_df).isEmpty()
    flows_df, sample_df = (
        df.fillna({SOURCE: "none"}).toPandas() for df in (flows_df, sample_df)
    )
    totals = flows_df.groupby(SOURCE)[TONNES].sum()

    def compute_inclusion_probability(df):
        return np.minimum(1, 200 * df[TONNES] / df[SOURCE].map(totals))

    np.testing.assert_allclose(
        sample_df[PROBABILITY], compute_inclusion_probability(sample_df)
    )
    assert (sample_df[PROBABILITY] == 1).sum() == (
        compute_inclusion_probability(flows_df) == 1
    ).sum()
    assert sample_df.groupby(SOURCE).size().max() <= 280
    estimates = (
        (sample_df[TONNES] / sample_df[PROBABILITY]).groupby(sample_df[SOURCE]).sum()
    )
    np.testing.assert_allclose(estimates, totals, rtol=0.2)


@pytest.mark.parametrize(("copies", "size"), [(2, 1), (40, 10), (1000, 200)])
def test_duplicate_rows_are_sampled_independently(spark, copies, size):
    n_strata = 1000
    df = spark.range(n_strata * copies).selectExpr(
        f"id % {n_strata} AS stratum", "2.5D AS weight"
    )
    sample_counts_df = (
        weighted_sample(df, "weight", ["stratum"], size).groupBy("stratum").count()
    )
    counts = sample_counts_df.toPandas()["count"].reindex(range(n_strata), fill_value=0)
    variance = size * (1 - size / copies)
    assert counts.mean() == pytest.approx(size, abs=4 * np.sqrt(variance / n_strata))
    assert counts.var() == pytest.approx(variance, rel=0.2)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    input_df = spark.range(3000).selectExpr(
        "nullif(id % 3, 0) AS stratum", "CAST(id % 700 AS double) AS w"
    )

    def sample(df, seed):
        return weighted_sample(df, "w", ["stratum"], 50, seed)

    assert_same_rows(sample(input_df.repartition(7), seed=1), sample(input_df, seed=1))
    assert not sample(input_df, seed=2).exceptAll(sample(input_df, seed=1)).isEmpty()
