"""Impute species for flows that the split left unallocated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    sqrt,
    when,
)

from tradeflow.columns import NAME, RANK, REPORTED_NAME, SOURCE, TONNES
from tradeflow.functions.labels import level_position
from tradeflow.operators.joins import join_lookup
from tradeflow.operators.ledger import Ledger
from tradeflow.operators.taxonomy import COARSE_RANKS, SPECIES
from tradeflow.operators.views import View, stack_views
from tradeflow.study import RANK_COLUMNS

_TAXON_KEY = (REPORTED_NAME, RANK)

# The 0.95 quantile of the normal distribution, which bounds a two-sided 90% interval.
_Z_90 = 1.6448536269514722


def reallocate_upward(ledger: Ledger, checklist: DataFrame) -> DataFrame:
    """Distribute each source's unallocated tonnes across the closest related species it landed.

    The search moves up the taxonomy until the source has opening landings in the taxon, and
    ``used_rank`` records that rank. A taxon with no match keeps its tonnes on one row with a null
    species. Each window partition holds one taxon's candidates: at most the checklist once per rank.
    """
    landed_species = ledger.accounts.where(
        (col(RANK) == SPECIES) & isnotnull("opening_t")
    )
    landed_species = landed_species.withColumnsRenamed(
        {f"{r}_taxon": RANK_COLUMNS[r] for r in COARSE_RANKS}
    )
    candidates = _stack_coarse_ranks(
        landed_species, "used_rank", "used_name", [SOURCE, NAME, "opening_t"]
    )
    unallocated_df = ledger.unserved().withColumnRenamed(NAME, REPORTED_NAME)
    joined_df = join_lookup(unallocated_df, _enclosing_taxa(checklist), _TAXON_KEY)
    joined_df = join_lookup(
        joined_df, candidates, [SOURCE, "used_rank", "used_name"], "left"
    )

    has_match = isnotnull(NAME)
    taxon_window = Window.partitionBy(SOURCE, *_TAXON_KEY)
    priority_window = taxon_window.orderBy(
        has_match.desc(), level_position("used_rank", COARSE_RANKS)
    )
    prop = coalesce(col("opening_t") / F.sum("opening_t").over(taxon_window), lit(1.0))
    return (
        joined_df.withColumn("_choice", F.rank().over(priority_window))
        .where("_choice = 1")
        .select(
            SOURCE,
            *_TAXON_KEY,
            when(has_match, col("used_rank")).alias("used_rank"),
            NAME,
            (col(TONNES) * prop).alias("tonnes"),
        )
    )


def learn_species_mix(proportions: DataFrame) -> DataFrame:
    """Estimate the species mix of each coarse name from the ledger's proportions.

    Each source with a balance in the taxon is one observation, with missing species counted as
    zero. ``prop`` is the mean and ``prop_sd`` is the predictive standard deviation for a new
    source. One pseudo-observation, with the variance of a Dirichlet distribution of concentration
    1, avoids underestimating the spread when there are few sources.
    """
    sums = _sum_mix_proportions(proportions)
    n = col("n_donors")
    prop = col("prop_sum") / col("n_donors")
    sum_sq_deviations = col("square_sum") - n * prop * prop + prop * (1 - prop) / 2
    prop_sd = sqrt(greatest(sum_sq_deviations, lit(0.0)) / n * (1 + 1 / n))
    return sums.select(
        *_TAXON_KEY, NAME, "n_donors", prop.alias("prop"), prop_sd.alias("prop_sd")
    )


def apply_species_mix(ledger: Ledger, mix: DataFrame) -> DataFrame:
    """Split the coarse flows of sources without landings using a learned mix, with 90% intervals.

    If no source has a balance under a name, its tonnes stay on one row with a null species.
    """
    sources_with_landings = (
        ledger.accounts.where(isnotnull("opening_t")).select(SOURCE).distinct()
    )
    coarse_flows = ledger.accounts.where(
        col(RANK).isin(*COARSE_RANKS) & col("is_finest")
    )
    coarse_flows = coarse_flows.where(isnotnull("flow_t")).withColumnRenamed(
        NAME, REPORTED_NAME
    )
    allocations = join_lookup(
        join_lookup(coarse_flows, sources_with_landings, [SOURCE], "left_anti"),
        mix,
        _TAXON_KEY,
        "left",
    )
    flow = col("flow_t")
    margin = col("prop_sd") * _Z_90
    return allocations.fillna({"n_donors": 0, "prop": 1.0, "prop_sd": 0.0}).select(
        SOURCE,
        *_TAXON_KEY,
        NAME,
        "n_donors",
        "prop",
        "prop_sd",
        (flow * col("prop")).alias("tonnes"),
        (flow * greatest(col("prop") - margin, lit(0.0))).alias("tonnes_low"),
        (flow * least(col("prop") + margin, lit(1.0))).alias("tonnes_high"),
    )


def species_mix_accuracy(proportions: DataFrame, checklist: DataFrame) -> DataFrame:
    """Evaluate the learned mix per rank using leave-one-out cross-validation.

    Each source's mix is compared with the mean of all other sources. The overlap of two mixes is
    the share of tonnage on which they agree. The baseline is a uniform split over the checklist.
    """
    species_counts = (
        _stack_coarse_ranks(checklist, RANK, REPORTED_NAME, [])
        .groupBy(*_TAXON_KEY)
        .count()
    )
    observations = join_lookup(
        proportions,
        _sum_mix_proportions(proportions).where("n_donors > 1"),
        [*_TAXON_KEY, NAME],
    )
    leave_one_out_mean = (col("prop_sum") - col("prop")) / (col("n_donors") - 1)
    n_cases = F.sum("prop")
    return (
        join_lookup(observations, species_counts, _TAXON_KEY)
        .groupBy(RANK)
        .agg(
            F.round(n_cases).cast("bigint").alias("n_cases"),
            (F.sum(least("prop", leave_one_out_mean)) / n_cases).alias(
                "learned_overlap"
            ),
            (F.sum(least("prop", 1 / col("count"))) / n_cases).alias("even_overlap"),
        )
    )


def _sum_mix_proportions(proportions: DataFrame) -> DataFrame:
    """Sum proportions and their squares per coarse taxon and species.

    Each source's proportions sum to 1, so a taxon's grand total equals its number of sources.
    """
    n_donors = F.round(F.sum("prop_sum").over(Window.partitionBy(*_TAXON_KEY))).cast(
        "bigint"
    )
    return (
        proportions.where(col(RANK) != SPECIES)
        .groupBy(*_TAXON_KEY, NAME)
        .agg(
            F.sum("prop").alias("prop_sum"), F.sum(F.pow("prop", 2)).alias("square_sum")
        )
        .withColumn("n_donors", n_donors)
    )


def _enclosing_taxa(checklist: DataFrame) -> DataFrame:
    """Map each coarse taxon to itself and every higher taxon containing one of its species."""

    def get_rank_level(rank_col: str) -> Column:
        return level_position(rank_col, COARSE_RANKS)

    lineage_cols = [RANK_COLUMNS[rank] for rank in COARSE_RANKS]
    taxa = _stack_coarse_ranks(checklist, RANK, REPORTED_NAME, lineage_cols)
    taxon_pairs = _stack_coarse_ranks(taxa, "used_rank", "used_name", _TAXON_KEY)
    return taxon_pairs.where(
        get_rank_level("used_rank") >= get_rank_level(RANK)
    ).distinct()


def _stack_coarse_ranks(
    species: DataFrame, rank_col: str, name_col: str, keep_cols: list[str]
) -> DataFrame:
    views = {
        r: View(isnotnull(RANK_COLUMNS[r]), **{name_col: RANK_COLUMNS[r]})
        for r in COARSE_RANKS
    }
    return stack_views(species, rank_col, views, keep_cols)
