"""Iterative proportional fitting of the producer-by-consumer trade matrix."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tradeflow.columns import CONSUMER, SOURCE, TONNES
from tradeflow.operators.joins import join_lookup
from tradeflow.runtime.scratch import materialize

_ITERATIONS_PER_PLAN = 5


def rake(
    cells: DataFrame, value_column: str, margins: Mapping[str, str], n_iterations: int
) -> DataFrame:
    """Scale the positive ``value_column`` to each margin in turn, ``n_iterations`` times.

    ``margins`` maps each key column to the column holding its target total. Each window partition
    covers a single row or column of the matrix, never the whole matrix.
    """
    scaling_exprs = [
        col(value_column)
        * col(target)
        / F.sum(value_column).over(Window.partitionBy(key))
        for key, target in margins.items()
    ]
    for iteration in range(n_iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            cells = materialize(cells, "raking")
        for scaling_expr in scaling_exprs:
            cells = cells.withColumn(value_column, scaling_expr)
    return cells


def rake_to_landings(
    mean_flows: DataFrame, landing_lines: DataFrame, n_iterations: int = 25
) -> DataFrame:
    """Rescale trade so that source totals match landings while preserving consumer shares.

    Sources without landings are dropped. Sources are scaled last, so their targets are met exactly
    even when the two margins cannot both be satisfied.
    """
    source_targets = landing_lines.groupBy(SOURCE).agg(
        F.sum("landings").alias("source_t")
    )
    cells = mean_flows.dropna(subset=[SOURCE, CONSUMER]).groupBy(SOURCE, CONSUMER)
    cells = join_lookup(
        cells.agg(F.sum(TONNES).alias("initial_t")), source_targets, [SOURCE]
    )
    cells = materialize(cells, "trade-matrix")
    scale_factor = (
        cells.groupBy(SOURCE, "source_t")
        .agg(F.sum("initial_t").alias("shipped_t"))
        .select(F.sum("source_t") / F.sum("shipped_t"))
        .scalar()
    )
    consumer_total = F.sum("initial_t").over(Window.partitionBy(CONSUMER))
    cells = cells.withColumns(
        {"consumer_t": consumer_total * scale_factor, "raked_t": col("initial_t")}
    )
    raked = rake(
        cells, "raked_t", {CONSUMER: "consumer_t", SOURCE: "source_t"}, n_iterations
    )
    return raked.select(SOURCE, CONSUMER, "initial_t", "raked_t")
