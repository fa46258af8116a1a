"""Fuzzy matching of misspelt names to checklist species by edit distance.

Segment-based blocking avoids a cross join. If a name is split into ``k + 1`` segments, ``k`` edits
leave at least one segment intact and shift it by at most ``k`` positions (Li, Deng, Wang and Feng,
"Pass-Join", VLDB 2011). An equi-join on segments therefore finds every candidate, and the number
of join keys per name is independent of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    floor,
    isnotnull,
    length,
    levenshtein,
    lit,
    min_by,
    sequence,
    struct,
    substring,
)

from tradeflow.columns import NAME, SOURCE, TONNES
from tradeflow.operators.joins import join_lookup
from tradeflow.operators.taxonomy import name_ranks
from tradeflow.runtime.scratch import materialize


def unmatched_names(
    mean_flows: DataFrame,
    landing_lines: DataFrame,
    checklist: DataFrame,
    max_edits: int = 2,
) -> DataFrame:
    """Return flow and landings names not in the checklist, with tonnage and a suggested match."""
    species = checklist.select(NAME)
    unmatched_flows = join_lookup(
        mean_flows, name_ranks(checklist), [NAME], "left_anti"
    )
    unmatched_landings = join_lookup(
        landing_lines.where(isnotnull(NAME)), species, [NAME], "left_anti"
    )
    names = materialize(
        unmatched_flows.select(lit("flows").alias("origin"), NAME, SOURCE, TONNES)
        .union(unmatched_landings.select(lit("landings"), NAME, SOURCE, "landings"))
        .groupBy("origin", NAME)
        .agg(F.sum(TONNES).alias("tonnes"), count_distinct(SOURCE).alias("n_sources")),
        "unmatched-names",
    )
    return join_lookup(names, nearest_names(names, species, max_edits), [NAME], "left")


def nearest_names(
    names: DataFrame, reference_names: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return the closest reference name within ``max_edits`` of each name as ``suggestion``.

    Names without a match are omitted. Ties go to the first in code-point order.
    """
    n_segments = max_edits + 1
    segments = (
        reference_names.select(
            col(NAME).alias("suggestion"), length(NAME).alias("length")
        )
        .withColumn("segment", _explode_range(0, max_edits))
        .withColumn("text", _segment("suggestion", n_segments, shift=lit(0)))
    )
    # Lower bound on the edit distance: edits before a segment account for its shift, and edits
    # after it account for the remaining length difference.
    min_edits = F.abs("shift") + F.abs(length(NAME) - col("length") - col("shift"))
    probes = (
        names.select(NAME)
        .withColumn(
            "length", _explode_range(length(NAME) - max_edits, length(NAME) + max_edits)
        )
        .withColumn("segment", _explode_range(0, max_edits))
        .withColumn("shift", _explode_range(-max_edits, max_edits))
        .where(min_edits <= max_edits)
        .withColumn("text", _segment(NAME, n_segments, shift=col("shift")))
    )
    return (
        join_lookup(probes, segments, ["length", "segment", "text"])
        .withColumn("edits", levenshtein(NAME, "suggestion", max_edits))
        .where("edits >= 0")
        .groupBy(NAME)
        .agg(min_by("suggestion", struct("edits", "suggestion")).alias("suggestion"))
    )


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _segment(name_column: str, n_segments: int, shift: Column) -> Column:
    """Extract the substring located by the ``segment`` and ``length`` columns, offset by ``shift``."""
    start = floor(col("length") * col("segment") / n_segments).cast("int")
    end = floor(col("length") * (col("segment") + 1) / n_segments).cast("int")
    return substring(name_column, start + shift + 1, end - start)
