"""Predict a species' risk score from related assessed species and its landings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    struct,
    when,
)

from tradeflow.columns import NAME
from tradeflow.operators.joins import join_lookup
from tradeflow.runtime.scratch import materialize
from tradeflow.study import RISK_SCORES

_RANKS_COARSE_TO_FINE = ("taxon_order", "family", "genus")


def predict_scores(
    checklist: DataFrame,
    scores: DataFrame,
    landing_lines: DataFrame,
    prior_weight: float = 3.0,
) -> DataFrame:
    """Return the listed ``rl_score`` and a ``predicted_score`` for every checklist species.

    Uses hierarchical shrinkage: the global mean score is blended with the means of the species'
    order, family and genus in turn, with the previous estimate weighted as ``prior_weight``
    observations. A ridge regression term then adjusts for the difference in log catch between the
    species and its relatives.

    Predictions are leave-one-out: the model consists of sums, and each species' own contribution
    is subtracted from all of them. A prediction can therefore be validated against the listed score.
    """
    min_score = float(min(RISK_SCORES.values()))
    max_score = float(max(RISK_SCORES.values()))
    species = materialize(
        _training_terms(checklist, scores, landing_lines), "risk-terms"
    )
    terms = ("n", "x", "y", "xx", "xy")
    global_sums = species.select(
        struct(*(F.sum(term).alias(term) for term in terms))
    ).scalar()
    n, x, y, xx, xy = (col("overall")[term] - col(term) for term in terms)
    safe_n = greatest(n, lit(1.0))
    fitted = species.withColumn("overall", global_sums).withColumns(
        {
            "kin_score": when(n > 0, y / safe_n).otherwise((min_score + max_score) / 2),
            "kin_catch": x / safe_n,
            "slope": (xy - x * y / safe_n) / (xx - x * x / safe_n + prior_weight),
        }
    )
    for rank in _RANKS_COARSE_TO_FINE:
        # A species with a null taxon has no relatives at this rank, so it gets its own partition.
        window = Window.partitionBy(rank, when(isnull(rank), col(NAME)))
        weight = _leave_one_out_sum("n", window) + prior_weight
        fitted = fitted.withColumns(
            {
                "kin_score": (
                    _leave_one_out_sum("y", window) + col("kin_score") * prior_weight
                )
                / weight,
                "kin_catch": (
                    _leave_one_out_sum("x", window) + col("kin_catch") * prior_weight
                )
                / weight,
            }
        )
    predicted = col("kin_score") + col("slope") * (col("catch") - col("kin_catch"))
    # Round off floating-point error, which varies with the order of summation.
    predicted = F.round(least(greatest(predicted, lit(min_score)), lit(max_score)), 6)
    return fitted.select(NAME, "rl_score", predicted.alias("predicted_score"))


def _training_terms(
    checklist: DataFrame, scores: DataFrame, landing_lines: DataFrame
) -> DataFrame:
    """Return each species' log ``catch`` and regression terms. The terms are 0 if unscored."""
    log_catch = landing_lines.groupBy(NAME).agg(log1p(F.sum("landings")).alias("catch"))
    species = join_lookup(
        checklist, scores.withColumnRenamed("species", NAME), [NAME], "left"
    )
    species = join_lookup(species, log_catch, [NAME], "left").fillna({"catch": 0.0})
    n = isnotnull("rl_score").cast("double")
    x = n * col("catch")
    y = coalesce("rl_score", lit(0.0))
    return species.withColumns({"n": n, "x": x, "y": y, "xx": x * x, "xy": x * y})


def _leave_one_out_sum(term: str, window: WindowSpec) -> Column:
    return F.sum(term).over(window) - col(term)
