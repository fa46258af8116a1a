"""Read delivered files with line numbers, so that errors can be reported by file and line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tradeflow.operators.joins import join_lookup
from tradeflow.runtime.scratch import materialize
from tradeflow.runtime.sizing import materialize_if_large

_BLOCK_KEY_COLUMNS = ("file_path", "file_block_start")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as rows of ``line_id, file_name, line_no, line_text``.

    Large files are split into blocks that are read in parallel. Lines are numbered within each
    block, so the per-file cumulative sum only has to process the blocks' line counts.
    """
    metadata_columns = (
        f"_metadata.{field}" for field in (*_BLOCK_KEY_COLUMNS, "file_name")
    )
    lines_df = spark.read.text(path).select(
        *metadata_columns,
        monotonically_increasing_id().alias("line_id"),
        col("value").alias("line_text"),
    )
    lines_df = materialize(lines_df, "delivered-lines")
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy(_BLOCK_KEY_COLUMNS[0]).orderBy(_BLOCK_KEY_COLUMNS[1])
    )
    offsets_df = (
        lines_df.groupBy(*_BLOCK_KEY_COLUMNS)
        .agg(count("*").alias("n_lines"), F.max("line_id").alias("last_id"))
        .select(*_BLOCK_KEY_COLUMNS, (cumulative_lines - col("last_id")).alias("shift"))
    )
    line_no = (col("line_id") + col("shift")).cast("int").alias("line_no")
    joined_df = join_lookup(
        lines_df, materialize_if_large(offsets_df), _BLOCK_KEY_COLUMNS
    )
    return joined_df.select("line_id", "file_name", line_no, "line_text")
