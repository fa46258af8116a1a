"""Compute multiple views of a DataFrame in a single scan."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, isnotnull, lit, struct, when

from tradeflow.functions.expressions import as_column


class View:
    """A row filter (``where``, all rows by default) and a set of derived columns."""

    def __init__(self, where: Column | None = None, **columns: Column | str) -> None:
        self.where = lit(True) if where is None else where
        self.columns = columns


def stack_views(
    df: DataFrame, tag_col: str, views: Mapping[str | int, View], keep: Sequence[str]
) -> DataFrame:
    """Return one row per input row and matching view.

    The output columns are ``tag_col`` (the view name), the derived columns, which must be the same
    for all views, and ``keep``. A union of the views would give the same rows but scan once per view.
    """

    def build_view_struct(name: str | int, view: View) -> Column:
        columns = (
            as_column(value).alias(column) for column, value in view.columns.items()
        )
        return when(view.where, struct(lit(name).alias(tag_col), *columns))

    view_structs = array(
        *(build_view_struct(name, view) for name, view in views.items())
    )
    return (
        df.where(reduce(operator.or_, (view.where for view in views.values())))
        .select(explode(view_structs).alias("_view"), *keep)
        .where(isnotnull("_view"))
        .select("_view.*", *keep)
    )
