"""Probability-proportional-to-size (PPS) sampling for estimating totals."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    count,
    exp,
    explode,
    floor,
    least,
    lit,
    log,
    log1p,
    sequence,
    shiftrightunsigned,
    struct,
    when,
)

from tradeflow.functions.expressions import content_hash
from tradeflow.operators.joins import join_lookup
from tradeflow.runtime.sizing import materialize_if_large

PROBABILITY = "inclusion_prob"


def weighted_sample(
    df: DataFrame, weight: str, strata: Sequence[str], size: int = 200, seed: int = 0
) -> DataFrame:
    """Independently sample about ``size`` rows with positive ``weight`` from each stratum.

    A row's ``inclusion_prob`` is ``size`` times its share of the stratum's weight, capped at 1.
    Dividing by it gives unbiased totals. Sampling depends only on ``seed`` and the row contents,
    so retried tasks and rewritten files give the same sample.

    Duplicate rows hash to the same random number, so they are counted and a single binomial draw
    decides how many to sample. No task has to iterate over all the duplicates.
    """
    uniform = shiftrightunsigned(content_hash(df.columns, seed), 11) / 2.0**53
    eligible = df.where(col(weight) > 0).withColumn("_u", uniform)
    candidates = (
        _prefilter_candidates(eligible, weight, strata, size)
        .groupBy(*eligible.columns, "_total")
        .agg(count("*").alias("_copies"))
        .withColumn(PROBABILITY, least(col(weight) * size / col("_total"), lit(1.0)))
    )
    n_sampled = _inverse_binomial(
        col("_copies"), col(PROBABILITY), col("_u"), max_mean=size
    )
    sampled = candidates.withColumn(
        "_copy", explode(array_repeat(lit(True), n_sampled))
    )
    return sampled.select(*df.columns, PROBABILITY)


def _prefilter_candidates(
    df: DataFrame, weight: str, strata: Sequence[str], size: int
) -> DataFrame:
    """Keep the rows whose random number ``_u`` may allow selection, and add the stratum total.

    A row and its duplicates can only be sampled if ``_u`` is below ``size`` times their combined
    weight share. They fall in one narrow band of ``_u``, whose share is an upper bound on theirs.
    Filtering on per-band sums means that only the few remaining candidates are shuffled.
    """
    df = df.withColumn("_band", floor(log("_u") * 2 * size))
    candidate_bands = (
        df.groupBy(*strata, "_band")
        .agg(F.sum(weight).alias("_bound"), F.min("_u").alias("_least"))
        .withColumn("_total", F.sum("_bound").over(Window.partitionBy(*strata)))
        .where(col("_least") <= col("_bound") * size / col("_total"))
        .select(*strata, "_band", "_total")
    )
    return join_lookup(df, materialize_if_large(candidate_bands), [*strata, "_band"])


def _inverse_binomial(n: Column, p: Column, uniform: Column, max_mean: int) -> Column:
    """Draw a binomial variate by inverse transform: count the ``k`` with ``uniform < P(X > k)``.

    Beyond ``max_k``, the tail probability is smaller than the resolution of ``uniform``.
    """
    max_k = max_mean + 10 * math.isqrt(max_mean) + 40
    initial_state = struct(
        (n * log1p(-p)).alias("log_mass"), lit(1.0).alias("tail"), lit(0).alias("k")
    )

    def update_state(state: Column, k: Column) -> Column:
        tail = state["tail"] - exp(state["log_mass"])
        log_mass = state["log_mass"] + log((n - k) / (k + 1) * p / (1 - p))
        n_successes = state["k"] + (uniform < tail).cast("int")
        return struct(
            log_mass.alias("log_mass"), tail.alias("tail"), n_successes.alias("k")
        )

    k_values = sequence(lit(0), least(n, lit(max_k)).cast("int") - 1)
    return when(p < 1, aggregate(k_values, initial_state, update_state)["k"]).otherwise(
        n.cast("int")
    )
