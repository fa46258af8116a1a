"""Tests for the physical plan properties that large-scale runs depend on."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, udf

from tests.support import assert_same_rows, get_physical_plan, session_settings
from tradeflow.columns import CHANNEL, EDITION, END_USE, NAME, SOURCE, TONNES, YEAR
from tradeflow.operators.joins import (
    drop_keys,
    drop_rare_keys,
    salted_join,
    keep_rare_keys,
)
from tradeflow.plans import split, trade
from tradeflow.plans.inputs import Study
from tradeflow.runtime.scratch import materialize


def find_flow_scans(df):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line and "/flows." in line
    ]


def test_extract_pushes_down_filters_and_avoids_shuffle(spark, small_release):
    extract_df = Study(spark, small_release).extract()
    (scan,) = find_flow_scans(extract_df)
    assert "EqualTo(end_use,direct human consumption)" in scan
    assert "LessThanOrEqual(year,2023)),EqualTo(hs_version,HS17)" in scan
    assert "Exchange hashpartitioning" not in get_physical_plan(extract_df)


def test_query_prunes_unused_columns(spark, small_release):
    (scan,) = find_flow_scans(trade.export_share_by_country(spark, small_release))
    scanned_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: struct")[2])
    assert set(scanned_columns) == {
        YEAR,
        EDITION,
        END_USE,
        SOURCE,
        CHANNEL,
        NAME,
        TONNES,
    }


@pytest.mark.parametrize(
    "query",
    [
        trade.market_partner_series,
        trade.skate_series_by_channel,
        trade.export_share_trends,
        trade.country_supply_balance,
        split.ledger_by_stage,
        split.allocation_sensitivity,
    ],
)
def test_query_scans_flows_once_without_cross_joins_or_python_udfs(
    spark, small_release, query
):
    result_df = query(spark, small_release)
    assert len(find_flow_scans(result_df)) == 1
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", get_physical_plan(result_df)
    )


@pytest.mark.parametrize("query", [split.ledger_by_stage, split.allocation_sensitivity])
def test_ledger_ranks_share_one_shuffle(spark, small_release, query):
    plan = get_physical_plan(query(spark, small_release))
    assert len(re.findall("Exchange hashpartitioning.*_stray", plan)) == 1


def test_ranking_applies_window_group_limit_before_final_shuffle(spark, small_release):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(trade.per_capita_ranking(spark, small_release)),
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_large_lookup_is_not_broadcast(spark, small_release):
    assert "Broadcast" not in get_physical_plan(
        trade.case_study_series(spark, small_release)
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_salted_join_distributes_hot_key_across_partitions(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    hot_key = lit("hot").alias("key")
    skewed_df = materialize(
        spark.range(0, 4000, numPartitions=1).select(hot_key, "id"), "rows"
    )
    lookup_df = materialize(
        spark.range(10).select(hot_key, col("id").alias("part")), "parts"
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], spread_by=["id"])
    rows_per_partition = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 40_000
    assert max(rows_per_partition) < 0.6 * 40_000


@pytest.mark.parametrize("n_copies", [0, 3000])
def test_drop_keys_with_large_key_set_avoids_shuffling_hot_keys(
    spark, monkeypatch, n_copies
):
    monkeypatch.setattr("tradeflow.runtime.sizing.BROADCAST_LIMIT", 5000)
    duplicates_df = spark.range(2 * n_copies).selectExpr("nullif(id % 2, 0) AS id")
    df = materialize(spark.range(1000).union(duplicates_df), "rows")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = drop_keys(df, spark.range(1, 9000, 2), ["id"])
        join_strategies = re.findall(
            r"SortMergeJoin|BroadcastHashJoin", get_physical_plan(filtered_df)
        )
    assert join_strategies == ["SortMergeJoin"] + ["BroadcastHashJoin"] * bool(n_copies)
    assert_same_rows(
        filtered_df, [(None,)] * n_copies + [(n,) for n in range(0, 1000, 2)]
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("crowded", [True, False])
def test_rare_key_matching_is_exact_despite_filter_false_positives(
    spark, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr("tradeflow.operators.joins._FILTER_ROWS", 1)
    df = spark.range(6000).selectExpr("nullif(id % 3000, 0) AS id")
    keys_df = spark.range(0, 9000, 10).selectExpr("nullif(id % 4500, 0) AS id")
    matched_rows = [(n or None,) for n in range(0, 3000, 10)]
    unmatched_rows = [(n,) for n in range(3000) if n % 10]
    assert_same_rows(keep_rare_keys(df, keys_df, ["id"]), matched_rows * 2)
    assert_same_rows(drop_rare_keys(df, keys_df, ["id"]), unmatched_rows * 2)


@pytest.mark.usefixtures("nothing_is_small")
def test_drop_rare_keys_scans_input_twice_even_with_hot_key(spark):
    rows_scanned = spark.sparkContext.accumulator(0)
    key_udf = udf(
        lambda n: rows_scanned.add(1) or (n if n < 80 else None), "long"
    ).asNondeterministic()
    df = spark.range(100).select(key_udf("id").alias("id"))
    filtered_df = drop_rare_keys(
        df, spark.range(10).selectExpr("nullif(id, 9) AS id"), ["id"]
    )
    assert_same_rows(filtered_df, [(n,) for n in range(9, 80)])
    assert rows_scanned.value == 2 * 100
