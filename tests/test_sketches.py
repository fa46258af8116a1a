from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, make_flow, create_df
from tradeflow import schemas
from tradeflow.columns import (
    CHANNEL,
    CONSUMER,
    EDITION,
    EXPORTER,
    NAME,
    SOURCE,
    TONNES,
    YEAR,
)
from tradeflow.operators import sketches
from tradeflow.sources.release import Release


def test_approximate_quantiles_are_within_rank_error(spark, medium_release):
    flows_df = Release(spark, medium_release)["flows"]
    tonnes_by_group = defaultdict(list)
    for *key, tonnes in (
        flows_df.select(EDITION, CHANNEL, TONNES).dropna(subset=TONNES).collect()
    ):
        tonnes_by_group[tuple(key)].append(tonnes)
    estimates = sketches.size_quantiles(flows_df).collect()
    assert len(estimates) == 5 * len(tonnes_by_group)
    for edition, channel, pct, n_rows, estimate in estimates:
        values = tonnes_by_group[edition, channel]
        assert n_rows == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (pct / 100 + 0.001) * n_rows + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (pct / 100 - 0.001) * n_rows - 1
        )


def test_route_counts_distinguish_null_positions_in_route_key(spark):
    rows = [
        make_flow("A", None, exporter=None),
        make_flow(None, None, exporter="A"),
        make_flow(None, None, exporter="A"),
    ]
    counts_df = sketches.route_counts(
        create_df(spark, schemas.FLOWS, [*rows, make_flow(year=None)])
    )
    assert_same_rows(counts_df, [("HS12", 2015, 3, 2, 0), ("HS12", None, 1, 1, 1)])


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    constant_columns = {column: lit("same") for column in (EDITION, SOURCE, EXPORTER)}
    varying_columns = {
        YEAR: col("id") % 2,
        CONSUMER: col("id"),
        NAME: col("id") % 48_000,
    }
    flows_df = spark.range(0, 200_000, numPartitions=1).withColumns(
        constant_columns | varying_columns
    )
    baseline_counts = sketches.route_counts(flows_df).drop("n_rows").collect()
    for row in baseline_counts:
        assert (row.n_routes, row.n_taxa) == pytest.approx((100_000, 24_000), rel=0.05)
    assert_same_rows(
        sketches.route_counts(flows_df.union(flows_df).repartition(5)).drop("n_rows"),
        baseline_counts,
    )


def test_heavy_routes_excludes_false_positives_from_bucket_collisions(spark):
    low_volume_rows = [make_flow(consumer=f"C{n}", tonnes=1) for n in range(800)]
    heavy_hitter_rows = [
        make_flow(None, tonnes=150),
        make_flow(None, tonnes=50),
        make_flow(None, tonnes=-50),
    ]
    routes_df = sketches.heavy_routes(
        create_df(spark, schemas.FLOWS, low_volume_rows + heavy_hitter_rows),
        min_share=0.2,
    )
    assert_same_rows(routes_df, [("HS12", None, "CCC", "g1 a", 200)])
