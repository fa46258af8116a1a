from pathlib import Path

import pyarrow as pa
import pyarrow.dataset as ds
import pytest
from pyspark.sql.functions import assert_true, col, isnull

from tests.support import assert_same_rows
from tradeflow.sources.published import CSV, PARQUET


@pytest.mark.parametrize("file_format", [PARQUET, CSV])
def test_republish_leaves_no_duplicates_for_spark_or_pyarrow_readers(
    spark, workspace, file_format
):
    workspace.publish("numbers", spark.range(5), file_format)
    assert_same_rows(
        workspace.publish("numbers", spark.range(2), file_format), [(0,), (1,)]
    )
    table_dir = workspace.path("numbers")
    assert spark.read.load(table_dir, file_format, header=True).count() == 2
    dataset = ds.dataset(table_dir, pa.schema({"id": pa.int64()}), file_format)
    assert sorted(dataset.to_table()["id"].to_pylist()) == [0, 1]


def test_partially_written_table_is_unreadable_until_rewritten(spark, workspace):
    table = workspace.table("numbers")
    table.write(spark.range(5))
    failing_df = spark.range(0, 9, 1, 1).where(
        isnull(assert_true(col("id") < 8, "stopped"))
    )
    with pytest.raises(Exception, match="stopped"):
        table.write(failing_df)
    with pytest.raises(FileNotFoundError, match="no finished table"):
        table.read()
    table.write(spark.range(3))
    assert table.read().count() == 3


def test_externally_written_directory_is_not_read_or_overwritten(spark, workspace):
    spark.range(5).write.parquet(workspace.path("numbers"))
    files_before = sorted(Path(workspace.path("numbers")).iterdir())
    with pytest.raises(FileNotFoundError, match="no finished table"):
        workspace.table("numbers").read()
    with pytest.raises(FileExistsError, match="did not write"):
        workspace.publish("numbers", spark.range(1))
    assert sorted(Path(workspace.path("numbers")).iterdir()) == files_before
