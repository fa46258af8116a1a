import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id

from tests.support import assert_same_rows, session_settings
from tradeflow.llm import batches, storage
from tradeflow.llm.rows import bounded_sample, with_group_totals


def test_file_is_visible_only_after_successful_write(spark, tmp_path):
    output_dir = storage.create_output_folder(spark, tmp_path)
    with pytest.raises(InterruptedError), storage.create_file(
        output_dir, "part"
    ) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "part").exists()
    for content in (b"first", b"retried"):
        with storage.create_file(output_dir, "part") as stream:
            stream.write(content)
    files_df = spark.read.format("binaryFile").load(output_dir).select("content")
    assert_same_rows(files_df, [(b"retried",)])


def test_group_totals_spread_skewed_key_across_partitions(spark):
    df = spark.range(9000).withColumn("group", expr("if(id % 3 = 0, -1, id)"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        group_size = count("*").alias("size")
        skewed_df = with_group_totals(
            df, "group", ["id"], group_size, having=col("size") > 1
        )
        partition_counts = (
            skewed_df.groupBy(spark_partition_id(), "size").count().collect()
        )
    assert (
        {row.size for row in partition_counts}
        == {sum(row["count"] for row in partition_counts)}
        == {3000}
    )
    assert max(row["count"] for row in partition_counts) < 750


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr("id % 1000 AS ticket")
    sample = bounded_sample(df, 40, "ticket").collect()
    assert len(sample) == len(set(sample)) == 40
    assert_same_rows(bounded_sample(df.repartition(3), 40, "ticket"), sample)


def test_map_tiles_reassembles_tiles_spanning_arrow_batches(spark):
    def count_rows(tiles):
        counts = tiles["tile"].value_counts()
        yield counts.field("values"), counts.field("counts")

    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS tile", "id")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        counts_df = batches.map_tiles(df, ["id"], count_rows, "tile long, n long")
        assert_same_rows(counts_df, [(tile, 2 * tile + 1) for tile in range(20)])


def test_iter_slices_groups_by_size_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_SIZE", 4)
    texts = pa.array(["skipped", "ab", "", "cde", "f" * 9, "g", ""])[1:]
    slices = [text_slice.to_pylist() for text_slice in batches.iter_slices(texts)]
    assert slices == [["ab", "", "cde"], ["f" * 9], ["g", ""]]
