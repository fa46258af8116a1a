"""Column expressions for spans: structs of ``kind``, ``start`` and exclusive ``end`` in code points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat_ws,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tradeflow.functions.expressions import let


def matches_with_positions(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of ``start, end, match``.

    Spark has no built-in for match offsets, so they are derived from a cumulative sum of the
    lengths of the matches and the gaps between them. The pattern must not match the empty string.
    """

    def add_positions(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches,
            running(lengths, lambda acc, x: x + coalesce(acc, lit(0))),
            lambda match, end: struct(
                (end - length(match)).alias("start"),
                end.alias("end"),
                match.alias("match"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_positions)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in ``O(n log n)`` steps (Hillis-Steele).

    ``combine(acc, x)`` must be associative and return ``x`` when ``acc`` is null.
    """

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(totals, lambda x, i: combine(get(totals, i - stride), x))

    def scan(items: Column) -> Column:
        exponents = sequence(lit(0), floor(log2(size(items) + 1)))
        return aggregate(exponents, items, scan_step)

    return let(values, scan)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")
