"""Species-level time series, built by applying the ledger period's proportions to every year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from tradeflow.columns import CONSUMER, NAME, RANK, REPORTED_NAME, SOURCE, TONNES, YEAR
from tradeflow.functions.aggregates import percent, total, weighted_mean
from tradeflow.operators.joins import salted_join, join_lookup
from tradeflow.operators.ledger import Ledger
from tradeflow.operators.taxonomy import SPECIES, split_by_rank
from tradeflow.runtime.sizing import materialize_if_large
from tradeflow.study import THREATENED_SCORE

_MIX_KEY = (SOURCE, REPORTED_NAME, RANK)
_ANNUAL_KEY = (YEAR, SOURCE, CONSUMER)


def resolve_annual_flows(
    flows: DataFrame, ledger: Ledger, checklist: DataFrame
) -> DataFrame:
    """Allocate positive tonnage to species and sum by year, source, consumer, name and ``resolved``.

    Flows that cannot be allocated keep their name and stay unresolved, preserving total tonnage.
    """
    allocations = _split_flows_by_mix(flows, ledger.proportions(), checklist)
    name = coalesce(NAME, REPORTED_NAME).alias(NAME)
    is_resolved = (isnotnull("prop") | (col(RANK) == SPECIES)).alias("resolved")
    return allocations.groupBy(*_ANNUAL_KEY, name, is_resolved).agg(
        F.sum("tonnes").alias("tonnes")
    )


def annual_risk_index(
    flows: DataFrame, ledger: Ledger, checklist: DataFrame, scores: DataFrame
) -> DataFrame:
    """Compute the mean score and threatened percentage of scored tonnage per year and consumer.

    Proportions are pre-aggregated by score, so each flow fans out to a few rows instead of hundreds.
    """
    scores = scores.select("species", "rl_score")
    score_mix = (
        join_lookup(ledger.proportions(), scores.toDF(NAME, "rl_score"), [NAME], "left")
        .groupBy(*_MIX_KEY, "rl_score")
        .agg(F.sum("prop").alias("prop"))
    )
    # A flow reported at species level has a score even if it has no matching ledger entry.
    species_scores = scores.toDF(REPORTED_NAME, "named_score").withColumn(
        RANK, lit(SPECIES)
    )
    allocations = _split_flows_by_mix(flows, materialize_if_large(score_mix), checklist)
    allocations = join_lookup(
        allocations, species_scores, [REPORTED_NAME, RANK], "left"
    )

    score = coalesce("rl_score", "named_score")
    scored_tonnes = total("tonnes", score.isNotNull())
    return allocations.groupBy(YEAR, CONSUMER).agg(
        F.sum("tonnes").alias("total_t"),
        scored_tonnes.alias("scored_t"),
        weighted_mean(score, "tonnes", skip_nulls=True).alias("rl_consumer_score"),
        percent(total("tonnes", score >= THREATENED_SCORE), scored_tonnes).alias(
            "threatened_share"
        ),
    )


def _split_flows_by_mix(
    flows: DataFrame, mix: DataFrame, checklist: DataFrame
) -> DataFrame:
    """Allocate each annual flow by its mix at its finest rank, leaving unmatched flows unsplit."""
    yearly = (
        flows.where(col(TONNES) > 0)
        .groupBy(*_ANNUAL_KEY, NAME)
        .agg(F.sum(TONNES).alias(TONNES))
    )
    ranked = split_by_rank(yearly, checklist).where("is_finest")
    allocations = salted_join(
        ranked.withColumnRenamed(NAME, REPORTED_NAME),
        mix,
        _MIX_KEY,
        _ANNUAL_KEY,
        "left",
    )
    return allocations.withColumn("tonnes", col(TONNES) * coalesce("prop", lit(1.0)))
