"""Parse the raw lines of delivered CSV files into typed flows or rejected records.

Spark's CSV parser tolerates unclosed quotes and accepts numbers such as ``1d`` or ``NaN``.
Malformed input must not be silently repaired, so only lines matching a strict regex are parsed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, from_csv, inline, when

from tradeflow.columns import QUANTITY_COLUMNS, TONNES, YEAR
from tradeflow.functions.aggregates import total
from tradeflow.functions.expressions import with_pushdown_barrier
from tradeflow.schemas import FLOWS

ACCEPTED, REJECTED, SKIPPED = OUTCOMES = ("accepted", "rejected", "skipped")

# Possessive quantifiers keep matching linear and avoid deep recursion on long lines.
_QUOTED_FIELD = '"(?:[^"]++|"")*+"'
_BARE_FIELD = '(?!")(?:[^,"]++|"[^,"]*+")*+'
_ANY_FIELD = f"(?:{_QUOTED_FIELD}|{_BARE_FIELD})"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_YEAR_FIELD, _QUANTITY_FIELD = (
    f'(?:{pattern}|"{pattern}"|NA|"NA"|"")?' for pattern in ("[0-9]{1,4}", _DECIMAL)
)
_EMPTY_OR_HEADER = rf'\A(?:\z|(?:{YEAR}|"{YEAR}")(?:,|\z))'


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add an ``outcome`` and rejection ``reason`` to each line of a batch or streaming DataFrame.

    Empty lines and headers are skipped. The reason is the first check that fails: ``field_count``
    (which includes unclosed quotes), ``year`` or ``quantity``. It is null unless rejected.
    """
    year_patterns = {YEAR: _YEAR_FIELD}
    validation_result = (
        when(
            _matches_field_patterns(
                year_patterns | dict.fromkeys(QUANTITY_COLUMNS, _QUANTITY_FIELD)
            ),
            ACCEPTED,
        )
        .when(col("line_text").rlike(_EMPTY_OR_HEADER), SKIPPED)
        .when(~_matches_field_patterns({}), "field_count")
        .when(~_matches_field_patterns(year_patterns), "year")
        .otherwise("quantity")
    )
    is_rejected = ~col("outcome").isin(ACCEPTED, SKIPPED)
    return lines.withColumn(
        "outcome", with_pushdown_barrier(validation_result)
    ).withColumns(
        {
            "outcome": when(is_rejected, REJECTED).otherwise(col("outcome")),
            "reason": when(is_rejected, col("outcome")),
        }
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Validate lines and parse accepted ones into typed columns; empty and ``NA`` become null."""
    accepted_text = when(col("outcome") == ACCEPTED, col("line_text"))
    csv_options = {"escape": '"', "nullValue": "NA", "emptyValue": "NA"}
    record = from_csv(accepted_text, FLOWS.simpleString(), csv_options)
    return validate_lines(lines).select("*", inline(array(record)))


def to_storage_format(parsed_df: DataFrame) -> DataFrame:
    """Null out the raw text of accepted lines, which does not need to be stored once parsed."""
    return parsed_df.withColumn(
        "line_text", when(col("outcome") != ACCEPTED, col("line_text"))
    )


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted, typed flows with their source line ID and file name."""
    return parsed_df.where(col("outcome") == ACCEPTED).select(
        "line_id", "file_name", *FLOWS.names
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return rejected lines with their location, raw text and reason, for the sender to fix."""
    rejected_df = parsed_df.where(col("outcome") == REJECTED)
    return rejected_df.select("line_id", "file_name", "line_no", "line_text", "reason")


def receipts(parsed_df: DataFrame) -> DataFrame:
    """Return line counts by outcome and total accepted tonnes for each file."""
    counts = (
        count_if(col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in OUTCOMES
    )
    return parsed_df.groupBy("file_name").agg(*counts, total(TONNES).alias("tonnes"))


def _matches_field_patterns(patterns: Mapping[str, str]) -> Column:
    """Check that a line has the ``FLOWS`` field count and matches the per-field ``patterns``."""
    line_pattern = ",".join(patterns.get(name, _ANY_FIELD) for name in FLOWS.names)
    return col("line_text").rlike(rf"\A{line_pattern}\z")
