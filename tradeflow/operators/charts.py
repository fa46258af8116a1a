"""Aggregations for area charts, bar charts and flow diagrams.

Each operator takes ``by``, the grouping columns that identify a chart, and computes all charts in
one pass. Input is pre-aggregated to one row per cell, so hot labels do not cause skew. Window
functions run only on those aggregates, whose size is bounded by the number of countries, taxa and
years. Null values count as 0, and null labels form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    concat,
    dense_rank,
    desc,
    first,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tradeflow.columns import YEAR
from tradeflow.functions.aggregates import total
from tradeflow.operators.joins import join_lookup
from tradeflow.operators.views import View, stack_views
from tradeflow.runtime.scratch import materialize
from tradeflow.runtime.sizing import materialize_if_large

OTHER = "Other"


def series_by_category(
    df: DataFrame,
    label: str,
    value: str,
    by: Sequence[str] = (),
    cutoff: float | Column = 0.05,
    stacked: bool | Column = True,
) -> DataFrame:
    """Sum ``value`` per chart, year and label.

    Labels whose share of the chart total across all years is below ``cutoff`` are grouped into
    ``Other``. In a ``stacked`` chart, each label is zero-filled across the chart's years. Both
    settings may be expressions over ``by``, so they can vary per chart.
    """
    totals = df.groupBy(*by, YEAR, label).agg(total(value).alias(value))
    series = _merge_minor_labels(totals, label, value, by, cutoff)
    return _fill_zeros(series, YEAR, value, by, where=lit(stacked))


def series_faceted(
    df: DataFrame,
    facet: str,
    label: str,
    value: str,
    by: Sequence[str] = (),
    n_facets: int = 3,
    cutoff: float = 0.05,
) -> DataFrame:
    """Build a stacked series for each of the top ``n_facets`` facets by total ``value``.

    Minor labels are determined across the selected facets, which all share the same years and labels.
    """
    totals = top_n_breakdown(df, facet, value, n_facets, [YEAR, label], by)
    panels = _merge_minor_labels(
        totals.select(*by, facet, YEAR, label, value), label, value, by, cutoff
    )
    for axis in (YEAR, facet):
        panels = _fill_zeros(panels, axis, value, by, where=lit(True))
    return panels


def top_n_breakdown(
    df: DataFrame,
    label: str,
    value: str,
    n: int = 10,
    segments: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` labels of each chart by total ``value``, broken down by ``segments``.

    Adds the label's ``total`` and its 1-based ``position``. Ties are broken by label, nulls last.
    """
    rank_window = Window.partitionBy(*by).orderBy(desc("total"), asc_nulls_last(label))
    return (
        df.groupBy(*by, label, *segments)
        .agg(total(value).alias(value))
        .withColumn("total", F.sum(value).over(Window.partitionBy(*by, label)))
        .withColumn("position", dense_rank().over(rank_window))
        .where(col("position") <= n)
    )


def flow_paths(
    df: DataFrame,
    stages: Sequence[str],
    value: str,
    by: Sequence[str] = (),
    cutoff: float = 0.03,
) -> DataFrame:
    """Sum ``value`` per diagram and path through the ``stages`` columns.

    At each stage, nodes whose share of the diagram total is below ``cutoff`` are grouped into
    ``Other``. Paths far outnumber nodes, so they stay distributed and join to a major-node lookup.
    """
    paths = materialize(
        df.groupBy(*by, *stages).agg(total(value).alias(value)), "paths"
    )
    major_nodes = materialize_if_large(
        paths.unpivot([*by, value], list(stages), "_stage", "_node")
        .groupBy(*by, "_stage", "_node")
        .agg(F.sum(value).alias(value))
        .withColumn(
            "_least", F.sum(value).over(Window.partitionBy(*by, "_stage")) * cutoff
        )
        .where(col(value) >= col("_least"))
        .groupBy(*by, "_node")
        .agg(collect_set("_stage").alias("_major_at"))
    )
    for stage in stages:
        keep_label = isnull(stage) | array_contains("_major_at", stage)
        paths = (
            join_lookup(
                paths,
                major_nodes.withColumnRenamed("_node", stage),
                [*by, stage],
                "left",
            )
            .withColumn(stage, when(keep_label, col(stage)).otherwise(OTHER))
            .drop("_major_at")
        )
    return paths.groupBy(*by, *stages).agg(F.sum(value).alias(value))


def path_links(
    paths: DataFrame, stages: Sequence[str], value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``value`` per link between adjacent stages; ``link_no`` is the 1-based link index."""
    links = {
        link_no: View(from_node=from_stage, to_node=to_stage)
        for link_no, (from_stage, to_stage) in enumerate(pairwise(stages), start=1)
    }
    return (
        stack_views(paths, "link_no", links, keep=[*by, value])
        .groupBy(*by, "link_no", "from_node", "to_node")
        .agg(F.sum(value).alias(value))
    )


def _merge_minor_labels(
    df: DataFrame, label: str, value: str, by: Sequence[str], cutoff: float | Column
) -> DataFrame:
    """Replace non-null labels below their chart's cutoff with ``Other`` and re-aggregate."""
    threshold = F.sum(value).over(Window.partitionBy(*by)) * cutoff
    is_minor = F.sum(value).over(Window.partitionBy(*by, label)) < col("_least")
    return (
        df.withColumn("_least", threshold)
        .withColumn(
            label, when(is_minor & isnotnull(label), OTHER).otherwise(col(label))
        )
        .groupBy(*(column for column in df.columns if column != value))
        .agg(F.sum(value).alias(value))
    )


def _fill_zeros(
    df: DataFrame, axis: str, value: str, by: Sequence[str], where: Column
) -> DataFrame:
    """Zero-fill the missing ``axis`` points of every series in the charts matching ``where``.

    A series is keyed by all other label columns. Points are wrapped in structs to preserve nulls.
    """
    series_keys = [column for column in df.columns if column not in (axis, value)]
    zero_point = struct(axis, lit(0.0).alias(value))
    zero_points = collect_set(when(where, zero_point)).over(Window.partitionBy(*by))
    missing_points = array_except(first("_zeros"), collect_list(zero_point))
    return (
        df.withColumn("_zeros", zero_points)
        .groupBy(*series_keys)
        .agg(concat(collect_list(struct(axis, value)), missing_points).alias("_points"))
        .select(*series_keys, inline("_points"))
        .select(*df.columns)
    )
