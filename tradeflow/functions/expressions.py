"""General helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, isnull, lit, transform, xxhash64


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, passing expressions through unchanged."""
    return col(value) if isinstance(value, str) else value


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Spark inlines an ordinary expression into every filter pushed past it, which repeats the
    computation, but it cannot push down a filter on a generator's output.
    """
    return explode(array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda x: body(x))[0]


def content_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns that, unlike Spark's, is sensitive to null positions."""
    return xxhash64(
        lit(seed), *(expr for name in columns for expr in (name, isnull(name)))
    )
