"""Extinction risk indices for each country's production and consumption."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lower,
    max_by,
    struct,
    when,
)

from tradeflow.columns import CONSUMER, NAME, RANK, REPORTED_NAME, SOURCE, TONNES
from tradeflow.functions.aggregates import total, weighted_mean
from tradeflow.functions.channels import is_foreign
from tradeflow.functions.labels import level_position, look_up
from tradeflow.operators.joins import join_lookup
from tradeflow.operators.taxonomy import SPECIES
from tradeflow.operators.views import View, stack_views
from tradeflow.study import RISK_SCORES, THREATENED_SCORE


def score_status(
    risk_status: DataFrame, scale: Mapping[str, int] = RISK_SCORES
) -> DataFrame:
    """Return each species' last listed status and its score (null if not in ``scale``)."""
    return (
        risk_status.where(isnotnull("species"))
        .groupBy(lower("species").alias("species"))
        .agg(max_by("status", "x").alias("status"))
        .withColumn("rl_score", look_up("status", scale))
    )


def status_order(scale: Mapping[str, int] = RISK_SCORES) -> Column:
    """Return a sort key for ``status``, most endangered first, or null if not in ``scale``."""
    return level_position("status", sorted(scale, key=scale.get, reverse=True))


def assessed_flows(resolved: DataFrame, scores: DataFrame) -> DataFrame:
    """Join status and score onto the flows, dropping species without a status."""
    assessed = scores.where(isnotnull("status")).withColumnRenamed("species", NAME)
    return join_lookup(resolved, assessed, [NAME])


def risk_index(
    assessed: DataFrame, by: Sequence[str], skip_unscored: bool = False
) -> DataFrame:
    """Return the tonnage-weighted mean ``score`` and total ``tonnes`` of each group.

    A status without a score, such as "data deficient", makes its group's score null. Set
    ``skip_unscored`` to exclude such flows from both aggregates.
    """
    if skip_unscored:
        assessed = assessed.where(isnotnull("rl_score"))
    return assessed.groupBy(*by).agg(
        weighted_mean("rl_score", TONNES).alias("score"), F.sum(TONNES).alias("tonnes")
    )


def risk_comparison(assessed: DataFrame, skip_unscored: bool = False) -> DataFrame:
    """Compute each country's producer and consumer risk indices in a single pass."""

    def pivot_side(side: str, column: str) -> Column:
        return F.max(when(col("side") == side, col(column)))

    return (
        risk_index(_stack_trade_sides(assessed), ["side", "country"], skip_unscored)
        .groupBy("country")
        .agg(
            pivot_side("producer", "score").alias("rl_producer_score"),
            pivot_side("producer", "tonnes").alias("production_live_t"),
            pivot_side("consumer", "score").alias("rl_consumer_score"),
            pivot_side("consumer", "tonnes").alias(TONNES),
        )
    )


def all_species_index(resolved: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each country's indices over all scored species, with scored and unscored tonnes."""
    is_scored = isnotnull("rl_score")

    def build_aggregates(side: str, prefix: str) -> list[Column]:
        matches_side = col("side") == side
        index = weighted_mean(
            when(matches_side, col("rl_score")), TONNES, skip_nulls=True
        )
        return [
            index.alias(f"rl_{side}_score"),
            total(TONNES, matches_side & is_scored).alias(f"{prefix}_scored_t"),
            total(TONNES, matches_side & ~is_scored).alias(f"{prefix}_unscored_t"),
        ]

    by_country = _stack_trade_sides(_join_scores(resolved, scores)).groupBy("country")
    return by_country.agg(
        *build_aggregates("producer", "production"),
        *build_aggregates("consumer", "consumption"),
    )


def hidden_threatened_trade(allocated: DataFrame, scores: DataFrame) -> DataFrame:
    """Return imported tonnes allocated to threatened species, per consumer and higher taxon.

    ``main_species`` is the threatened species with the most tonnes; ties go to the first by name.
    """
    keys = [CONSUMER, REPORTED_NAME, RANK]
    imports = allocated.where(is_foreign() & (col(RANK) != SPECIES))
    per_species = imports.groupBy(*keys, NAME).agg(F.sum(TONNES).alias(TONNES))
    is_threatened = col("rl_score") >= THREATENED_SCORE
    sort_key = struct(-F.round(TONNES, 6), NAME)
    return (
        _join_scores(per_species, scores)
        .groupBy(*keys)
        .agg(
            total(TONNES).alias("tonnes"),
            total(TONNES, is_threatened).alias("threatened_t"),
            total(TONNES, isnull("rl_score")).alias("unscored_t"),
            count_if(is_threatened).alias("n_threatened"),
            F.min(when(is_threatened, sort_key))[NAME].alias("main_species"),
        )
    )


def species_without_score(resolved: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the species that have no risk score, with the reason and the affected tonnage."""
    score_lookup = scores.withColumn(NAME, col("species"))
    reason = (
        when(isnull("species"), "unlisted")
        .when(isnull("status"), "no_status")
        .otherwise("unscored")
    )
    return (
        join_lookup(resolved.where(isnotnull(NAME)), score_lookup, [NAME], "left")
        .where(isnull("rl_score"))
        .groupBy(NAME, reason.alias("reason"), "status")
        .agg(F.sum(TONNES).alias("tonnes"), count_distinct(SOURCE).alias("n_sources"))
    )


def _join_scores(flows: DataFrame, scores: DataFrame) -> DataFrame:
    return join_lookup(flows, scores.withColumnRenamed("species", NAME), [NAME], "left")


def _stack_trade_sides(flows: DataFrame) -> DataFrame:
    sides = {"producer": View(country=SOURCE), "consumer": View(country=CONSUMER)}
    return stack_views(flows, "side", sides, keep=["rl_score", TONNES])
