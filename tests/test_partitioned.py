import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, udf

from tests.support import assert_same_rows, create_df, get_physical_plan
from tradeflow.runtime import files
from tradeflow.sources.partitioned import IDLE, PartitionedTable, partition_by_values

SCHEMA = "key string, step int"


@pytest.fixture
def table(spark, workspace):
    return PartitionedTable(spark, workspace.path("keyed"), partition_by_values("key"))


def test_upsert_replaces_all_rows_per_key_with_bounded_directory_count(spark, table):
    rng, keys, expected = random.Random(2), [None, "", "a", "A", "b/c=%", "é"], []
    for step in range(7):
        rows, deleted_key = [(key, step) for key in rng.choices(keys, k=3)], rng.choice(
            keys
        )
        table.upsert(
            create_df(spark, SCHEMA, rows),
            ["key"],
            create_df(spark, "key string", [(deleted_key,)]),
        )
        replaced_keys = {deleted_key, *(key for key, _ in rows)}
        expected = [row for row in expected if row[0] not in replaced_keys] + rows
        assert_same_rows(table.read(), expected)
    assert "Join" not in get_physical_plan(table.read())
    assert len(list(Path(table.folder).rglob("part=*"))) <= 2 * len(keys)


def test_failure_before_commit_preserves_existing_rows(spark, table, monkeypatch):
    def fail_commit(*_):
        raise InterruptedError

    table.create(create_df(spark, SCHEMA, [("a", 0), ("b", 0)]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "replace", fail_commit)
        table.upsert(create_df(spark, SCHEMA, [("a", 1), ("c", 1)]), ["key"])
    assert_same_rows(table.read(), [("a", 0), ("b", 0)])

    table.upsert(
        create_df(spark, SCHEMA, [("c", 2)]),
        ["key"],
        create_df(spark, "key string", [("a",)]),
    )
    assert_same_rows(table.read(), [("b", 0), ("c", 2)])


def test_idle_partition_is_rewritten_only_when_upsert_matches_its_rows(spark, table):
    idle_rows = [("A", 0), ("b", 0), ("c", 0), (None, 0), (None, 0)]
    table.create(
        create_df(spark, SCHEMA, [("a", 0)]),
        resting=create_df(spark, SCHEMA, idle_rows),
    )
    idle_files = set(table.read([IDLE]).inputFiles())
    table.upsert(create_df(spark, SCHEMA, [("a", 1)]), ["key"])
    assert idle_files and idle_files < set(table.read().inputFiles())
    assert_same_rows(table.read(), [("a", 1), *idle_rows])

    table.upsert(create_df(spark, SCHEMA, [(None, 2)]), ["key"])
    assert IDLE not in table.current().slots
    assert_same_rows(table.read(), [("a", 1), ("A", 0), ("b", 0), ("c", 0), (None, 2)])


def test_replace_keys_skips_repartition_when_gather_is_disabled(spark, workspace):
    table = PartitionedTable(
        spark, workspace.path("keyed"), partition_by_values("key"), gather=False
    )
    table.create(create_df(spark, SCHEMA, [("a", 0), ("A", 0), ("b", 0), (None, 0)]))
    updates_df = spark.range(1, 4, numPartitions=3).selectExpr(
        "'a' AS key", "int(id) AS step"
    )
    table.replace_keys(create_df(spark, "key string", [("a",), (None,)]), updates_df)
    assert_same_rows(table.read(), [("a", 1), ("a", 2), ("a", 3), ("A", 0), ("b", 0)])
    assert len(table.read(["of-a"]).inputFiles()) == 4


@pytest.mark.parametrize("gather", [True, False])
def test_replace_keys_evaluates_input_once_and_can_empty_table(
    spark, workspace, gather
):
    table = PartitionedTable(
        spark, workspace.path("keyed"), partition_by_values("key"), gather
    )
    table.create(create_df(spark, SCHEMA, [("a", 0), (None, 0), (None, 0)]))
    udf_calls = spark.sparkContext.accumulator(0)
    key_udf = udf(lambda _: udf_calls.add(1) or "a").asNondeterministic()
    updates_df = spark.range(1, 3).select(
        key_udf("id").alias("key"), col("id").cast("int").alias("step")
    )
    keys_df = create_df(spark, "key string", [("a",), (None,)])
    table.replace_keys(keys_df, updates_df)
    assert udf_calls.value == 2
    assert_same_rows(table.read(), [("a", 1), ("a", 2)])

    for _ in range(2):
        table.replace_keys(keys_df, create_df(spark, SCHEMA, []))
        assert table.current().slots == {}


def test_create_and_upsert_accept_empty_input(spark, table):
    empty_df = create_df(spark, SCHEMA, [])
    table.create(empty_df)
    table.upsert(empty_df, ["key"], progress=3)
    assert table.read().dtypes == empty_df.dtypes and table.read().isEmpty()
    assert table.current().progress == 3
