"""Pivot totals to wide format, with a catch-all column so that no rows are dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tradeflow.functions.aggregates import strict_sum


def pivot_totals(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    label_to_column: Mapping[str, str],
    value_col: str,
    rest: str = "unlisted",
    skip_nulls: bool = False,
) -> DataFrame:
    """Sum ``value_col`` by ``keys``, pivoting labels into the columns in ``label_to_column``.

    Unmapped and null labels go to the ``rest`` column. A cell with no rows is 0. Any null value
    makes its cell null; with ``skip_nulls``, a cell is null only if all of its values are null.
    Uses a single aggregation, whereas Spark's built-in pivot needs two.
    """

    def sum_where(condition: Column) -> Column:
        if not skip_nulls:
            return strict_sum(value_col, condition)
        non_null_sum = F.sum(when(condition, col(value_col)))
        return when(count_if(condition) == 0, 0.0).otherwise(non_null_sum)

    is_unmapped = ~coalesce(col(pivot_col).isin(*label_to_column), lit(False))
    label_aggs = (
        sum_where(col(pivot_col) == label).alias(name)
        for label, name in label_to_column.items()
    )
    return df.groupBy(*keys).agg(*label_aggs, sum_where(is_unmapped).alias(rest))
