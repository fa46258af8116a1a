"""LOESS smoothing of each country's yearly time series, for all countries in one job.

The input is pre-aggregated to one row per group and year, so a task holds a few dozen points at a
time regardless of the size of the flow table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tradeflow.functions.local_regression import band_scale, smoother_matrix
from tradeflow.operators.groups import map_groups


def loess_fit(
    points: DataFrame, x: str, y: str, by: Sequence[str], span: float = 0.75
) -> DataFrame:
    """Add ``fitted_<y>``, the local quadratic regression of ``y`` on ``x`` evaluated at each row.

    The result is null where ``x`` or ``y`` is missing or the group has too few distinct points.
    """
    _validate_span(span)
    fitted_column = f"fitted_{y}"

    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        observed = group.dropna(subset=[x, y])
        xs = observed[x].to_numpy(float)
        curve = smoother_matrix(xs, xs, span) @ observed[y].to_numpy(float)
        return group.assign(**{fitted_column: pd.Series(curve, observed.index)})

    schema = f"{points.drop(*by).schema.toDDL()}, {fitted_column} double"
    return map_groups(points, by, fit_group, schema).select(
        *points.columns, fitted_column
    )


def loess_band(
    points: DataFrame,
    x: str,
    y: str,
    by: Sequence[str],
    span: float = 0.75,
    level: float = 0.95,
    grid_size: int = 80,
    min_distinct: int = 10,
) -> DataFrame:
    """Evaluate the :func:`loess_fit` curve and its pointwise confidence band on a uniform grid.

    Groups with fewer than ``min_distinct`` distinct values of ``x`` are omitted.
    """
    _validate_span(span)
    columns = ["grid_no", x, f"fitted_{y}", "band_low", "band_high"]

    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        xs = group[x].to_numpy(float)
        ys = group[y].to_numpy(float)
        if len(np.unique(xs)) < min_distinct:
            return pd.DataFrame(columns=columns)
        grid = np.linspace(xs.min(), xs.max(), grid_size)
        smoother = smoother_matrix(xs, grid, span)
        curve = smoother @ ys
        margin = np.linalg.norm(smoother, axis=1) * band_scale(xs, ys, span, level)
        values = (
            np.arange(1, grid_size + 1),
            grid,
            curve,
            curve - margin,
            curve + margin,
        )
        return pd.DataFrame(dict(zip(columns, values, strict=True)))

    schema = ", ".join(["grid_no int", *(f"{column} double" for column in columns[1:])])
    return map_groups(
        points.select(*by, x, y).dropna(subset=[x, y]), by, fit_group, schema
    )


def _validate_span(span: float) -> None:
    if not 0 < span <= 1:
        raise ValueError(
            "span is the fraction of the points in each local fit: above 0, up to 1"
        )
