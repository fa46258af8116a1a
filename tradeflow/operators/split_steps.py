"""Individual steps of the species split, applied to a caller-supplied ledger.

The ledger has one row per source and species, with its ``balance_t`` and higher taxa. Chaining the
steps is equivalent to the single-pass ``Ledger.settle``. Use them to inspect, modify or branch from
the intermediate ledger between two ranks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tradeflow.columns import NAME, RANK, REPORTED_NAME, SOURCE, TONNES
from tradeflow.operators.joins import salted_join, join_lookup
from tradeflow.operators.ledger import BALANCE_TOLERANCE, opening_balances
from tradeflow.operators.taxonomy import SPECIES, UNRANKED
from tradeflow.runtime.scratch import materialize
from tradeflow.runtime.sizing import materialize_if_large
from tradeflow.study import RANK_COLUMNS, validate_ranks

BALANCE = "balance_t"


def open_ledger(lines: DataFrame, checklist: DataFrame) -> DataFrame:
    """Build the initial ledger of opening balances, before any debits."""
    return opening_balances(lines, checklist).withColumnRenamed("landings", BALANCE)


def flows_at_rank(flows: DataFrame, checklist: DataFrame, rank: str) -> DataFrame:
    """Filter to flows whose scientific name appears in the checklist at ``rank``."""
    return join_lookup(flows, _names_at_ranks(checklist, [rank]), [NAME], "left_semi")


def allocate_rank(
    flows: DataFrame, ledger: DataFrame, rank: str, keep_unallocated: bool = False
) -> DataFrame:
    """Allocate flows of one rank to their source's species, in proportion to ledger balances.

    Species-level flows pass through unchanged. A higher-rank flow whose taxon has no balance is
    dropped or, with ``keep_unallocated``, kept as one row with its full tonnage and a null species.
    """
    dimension_cols = [
        column for column in flows.columns if column not in (NAME, TONNES)
    ]
    flows = flows.withColumnRenamed(NAME, REPORTED_NAME)
    if rank == SPECIES:
        allocations = flows.withColumns({NAME: col(REPORTED_NAME), "prop": lit(1.0)})
    else:
        taxon = col(RANK_COLUMNS[rank])
        prop = col(BALANCE) / F.sum(BALANCE).over(Window.partitionBy(SOURCE, taxon))
        candidates = ledger.where(taxon.isNotNull() & (col(BALANCE) > 0))
        weights = candidates.select(
            SOURCE, taxon.alias(REPORTED_NAME), NAME, prop.alias("prop")
        )
        how = "left" if keep_unallocated else "inner"
        allocations = salted_join(
            flows,
            materialize_if_large(weights),
            [SOURCE, REPORTED_NAME],
            flows.columns,
            how,
        )
    tonnes = (col(TONNES) * coalesce("prop", lit(1.0))).alias(TONNES)
    return allocations.select(
        *dimension_cols, REPORTED_NAME, lit(rank).alias(RANK), NAME, "prop", tonnes
    )


def debit_ledger(ledger: DataFrame, allocations: DataFrame) -> DataFrame:
    """Subtract the allocated tonnes per source and species, recording them in ``debit_t``.

    Rows whose balance is depleted or overdrawn are dropped.
    """
    debits = allocations.where(isnotnull(NAME)).groupBy(SOURCE, NAME)
    debits = debits.agg(F.sum(TONNES).alias("debit_t"))
    debited = join_lookup(ledger.drop("debit_t"), debits, [SOURCE, NAME], "left")
    new_balance = col(BALANCE) - col("debit_t")
    remaining = debited.fillna({"debit_t": 0.0}).where(
        new_balance > BALANCE_TOLERANCE * col(BALANCE)
    )
    return remaining.withColumn(BALANCE, new_balance)


def compare_rank_lists(
    flows: DataFrame,
    ledger: DataFrame,
    checklist: DataFrame,
    rank_lists: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Run the split for each ``rank_list`` and sum ``tonnes`` by source, ``outcome`` and name.

    The outcome is ``allocated`` (assigned to a species), ``unallocated`` (no balance available),
    ``unranked`` (the name has none of the listed ranks) or ``latent`` (remaining in the ledger).
    Rank lists with a common prefix reuse the results of those steps.
    """
    totals = materialize(
        flows.groupBy(SOURCE, NAME).agg(F.sum(TONNES).alias(TONNES)), "totals"
    )

    @cache
    def allocate_last_rank(ranks: tuple[str, ...]) -> DataFrame:
        rank_flows = flows_at_rank(totals, checklist, ranks[-1])
        allocations = allocate_rank(
            rank_flows, get_ledger_after(ranks[:-1]), ranks[-1], keep_unallocated=True
        )
        return materialize(allocations, "pieces")

    @cache
    def get_ledger_after(ranks: tuple[str, ...]) -> DataFrame:
        remaining = (
            debit_ledger(get_ledger_after(ranks[:-1]), allocate_last_rank(ranks))
            if ranks
            else ledger
        )
        return materialize(remaining, "ledger")

    def compute_outcomes(label: str, ranks: tuple[str, ...]) -> DataFrame:
        validate_ranks(ranks)
        allocations = reduce(
            DataFrame.union,
            (allocate_last_rank(ranks[: n + 1]) for n in range(len(ranks))),
        )
        outcome = when(isnull(NAME), "unallocated").otherwise("allocated")
        unranked = join_lookup(
            totals, _names_at_ranks(checklist, ranks), [NAME], "left_anti"
        )
        return (
            allocations.select(SOURCE, outcome, coalesce(NAME, REPORTED_NAME), TONNES)
            .union(unranked.select(SOURCE, lit(UNRANKED), NAME, TONNES))
            .union(get_ledger_after(ranks).select(SOURCE, lit("latent"), NAME, BALANCE))
            .select(lit(label), "*")
        )

    group_cols = ["rank_list", SOURCE, "outcome", NAME]
    outcome_dfs = (
        compute_outcomes(label, tuple(ranks)) for label, ranks in rank_lists.items()
    )
    outcomes = reduce(DataFrame.union, outcome_dfs).toDF(*group_cols, "tonnes")
    return outcomes.groupBy(*group_cols).agg(F.sum("tonnes").alias("tonnes"))


def _names_at_ranks(checklist: DataFrame, ranks: Sequence[str]) -> DataFrame:
    names = array(*(RANK_COLUMNS[rank] for rank in ranks))
    return checklist.select(explode(names).alias(NAME)).dropna()
