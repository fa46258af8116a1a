"""Sums and ratios with explicit null handling.

Shares and thresholds use :func:`strict_sum`, so that a missing quantity is never mistaken for a
small one. Charts and reconciliations use :func:`total`, which sums the non-null values.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from tradeflow.functions.expressions import as_column


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum the rows matching ``condition``, treating nulls as 0. Return 0 if no rows match."""
    filtered_value = value if condition is None else when(condition, as_column(value))
    return coalesce(F.sum(filtered_value), lit(0.0))


def strict_sum(value: Column | str, condition: Column | None = None) -> Column:
    """Sum the rows matching ``condition``, propagating nulls. Return 0 if no rows match."""
    is_missing = isnull(value) if condition is None else condition & isnull(value)
    return when(count_if(is_missing) == 0, total(value, condition))


def strict_sum_over(value: Column | str, window: WindowSpec) -> Column:
    """Compute :func:`strict_sum` as a window aggregate."""
    return when(bool_and(isnotnull(value)).over(window), F.sum(value).over(window))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0."""
    return try_divide(as_column(numerator) * 100, denominator)


def weighted_mean(
    value: Column | str, weight: Column | str, skip_nulls: bool = False
) -> Column:
    """Compute the weighted mean. Null values propagate unless ``skip_nulls`` excludes them."""
    weighted_value = as_column(value) * as_column(weight)
    if skip_nulls:
        return try_divide(F.sum(weighted_value), total(weight, isnotnull(value)))
    return try_divide(strict_sum(weighted_value), F.sum(weight))
