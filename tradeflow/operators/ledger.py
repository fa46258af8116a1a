"""Ledger of landings not yet accounted for by flows.

Flows are debited rank by rank, from species up to class. A coarse flow is allocated to the
species in its taxon in proportion to their balances. If a taxon holds ``S`` tonnes and its
flows sum to ``D``, every balance in it is scaled by the same factor ``1 - D/S``. The ledger
therefore needs only totals per source and name rather than individual flows, and all ranks
are settled in a single pass of window aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lower

from tradeflow.columns import NAME, RANK, REPORTED_NAME, ROUTE_COLUMNS, SOURCE, TONNES
from tradeflow.functions.aggregates import strict_sum, total
from tradeflow.functions.years import in_period
from tradeflow.operators.joins import join_lookup, full_outer_totals
from tradeflow.operators.taxonomy import SPECIES, UNRANKED, split_by_rank
from tradeflow.runtime.scratch import materialize
from tradeflow.study import (
    DEFAULT_SPLIT,
    SPLIT_RANKS,
    UNKNOWN_COUNTRY,
    Period,
    validate_ranks,
)

# A taxon with less than this fraction of its balance remaining is treated as depleted. Otherwise,
# a floating-point residual would be allocated all of a later, coarser flow.
BALANCE_TOLERANCE = 1e-9


def average_flows(
    flows: DataFrame,
    period: Period = DEFAULT_SPLIT.period,
    min_tonnes: float = DEFAULT_SPLIT.min_flow_t,
) -> DataFrame:
    """Return mean annual tonnes per route and name, keeping non-null means >= ``min_tonnes``."""
    return (
        flows.where(in_period(period))
        .groupBy(*ROUTE_COLUMNS, NAME)
        .agg((strict_sum(TONNES) / period.n_years).alias(TONNES))
        .where(col(TONNES) >= min_tonnes)
    )


def landing_lines(
    landings: DataFrame, min_tonnes: float = DEFAULT_SPLIT.min_landings_t
) -> DataFrame:
    """Keep landings of at least ``min_tonnes`` and normalize source and name to match the flows."""
    return landings.where(col("landings") >= min_tonnes).select(
        col("country").alias(SOURCE), lower("species").alias(NAME), "landings"
    )


def opening_balances(landings: DataFrame, checklist: DataFrame) -> DataFrame:
    """Sum landings per source and species and add the lineage, null if not in the checklist."""
    landing_totals = landings.groupBy(SOURCE, NAME).agg(
        F.sum("landings").alias("landings")
    )
    return join_lookup(landing_totals, checklist, [NAME], "left")


def reconcile_totals(mean_flows: DataFrame, landings: DataFrame) -> DataFrame:
    """Return each source's flow and landings totals and their absolute difference."""
    return full_outer_totals(
        mean_flows.select(SOURCE, col(TONNES).alias("flow_total")),
        landings.select(SOURCE, col("landings").alias("landings_total")),
        [SOURCE],
    ).withColumn("diff", F.abs(col("flow_total") - col("landings_total")))


@dataclass(frozen=True)
class Ledger:
    """A settled ledger with one account per source, name and taxonomic rank.

    Each account has the following columns:

    - ``flow_t``: total flow tonnes reported under its name, or null if there are no flows.
    - ``<stage>_t``: its balance after each stage, or null if it has no landings or is depleted.
    - ``<rank>_taxon``: the taxon it is settled in at each coarse rank. A species is settled in
      all of its higher taxa, a coarse name in itself, and an unranked name in none.
    - ``<rank>_stock``: the total species balance of that taxon before its flows were debited.
    """

    accounts: DataFrame
    keys: tuple[str, ...] = (SOURCE,)
    ranks: tuple[str, ...] = SPLIT_RANKS

    @classmethod
    def settle(
        cls,
        mean_flows: DataFrame,
        landings: DataFrame,
        checklist: DataFrame,
        by: Sequence[str] = (),
        ranks: Sequence[str] = SPLIT_RANKS,
    ) -> Ledger:
        """Debit flows rank by rank. The ``by`` columns, present in both inputs, identify scenarios.

        A source's accounts are co-located in one partition only for names in the checklist, which
        bounds their number. Other names, such as misspellings, are distributed by ``_stray``.
        """
        validate_ranks(ranks)
        keys = (*by, SOURCE)
        accounts = _open_accounts(mean_flows, landings, checklist, keys, ranks)
        accounts = accounts.repartition(*keys, "_stray")
        for prev_rank, rank in pairwise(ranks):
            taxon_window = (
                f"OVER (PARTITION BY {', '.join(keys)}, _stray, {rank}_taxon)"
            )
            balance = f"{prev_rank}_t"
            stock = f"sum({_eligible_balance_sql(prev_rank, rank)}) {taxon_window}"
            new_balance = _balance_after_debit_sql(
                balance, stock, debit=f"sum({_flow_at_rank_sql(rank)}) {taxon_window}"
            )
            accounts = accounts.selectExpr(
                "*",
                f"{stock} AS {rank}_stock",
                f"if({_eligible_balance_sql(prev_rank, rank)} IS NULL, {balance}, {new_balance}) AS {rank}_t",
            )
        return cls(accounts.drop("_stray"), keys, tuple(ranks))

    @property
    def stages(self) -> tuple[str, ...]:
        """The stages at which account balances are recorded."""
        return ("opening", *self.ranks)

    def materialized(self) -> Ledger:
        """Return a copy with the accounts materialized to avoid recomputation on reuse."""
        return replace(self, accounts=materialize(self.accounts, "ledger"))

    def balances(self) -> DataFrame:
        """Return the remaining balance per source and species after each stage."""
        stage_cols = [col(f"{stage}_t").alias(stage) for stage in self.stages]
        return (
            self.accounts.unpivot([*self.keys, NAME], stage_cols, "stage", "balance_t")
            .where(isnotnull("balance_t"))
            .select("stage", *self.keys, NAME, "balance_t")
        )

    def closing_balances(self) -> DataFrame:
        """Return the landings not accounted for by flows at any rank."""
        remaining_df = self.accounts.where(isnotnull(self._closing))
        return remaining_df.selectExpr(*self.keys, NAME, f"{self._closing} AS {TONNES}")

    def proportions(self) -> DataFrame:
        """Return each species' share ``prop`` of a source's flows under a reported name.

        Flows already reported at species level keep their name, with or without landings.
        """
        stack_rows = [f"'{SPECIES}', {NAME}, if({RANK} = '{SPECIES}', double(1), NULL)"]
        for prev_rank, rank in pairwise(self.ranks):
            stack_rows.append(
                f"'{rank}', {rank}_taxon, {_eligible_balance_sql(prev_rank, rank)} / {rank}_stock"
            )
        stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({RANK}, {REPORTED_NAME}, prop)"
        return self.accounts.selectExpr(*self.keys, NAME, stack_expr).where(
            isnotnull("prop")
        )

    def unserved(self) -> DataFrame:
        """Return tonnes per source, coarse name and rank with no species balance to allocate to."""
        unallocated_df = self.accounts.where(self._is_unserved)
        return unallocated_df.selectExpr(*self.keys, NAME, RANK, f"flow_t AS {TONNES}")

    def reconciliation(self) -> DataFrame:
        """Apply :func:`reconcile_totals` to the ledger's input flows and landings."""
        finest_accounts = self.accounts.where("is_finest")
        finest_accounts = finest_accounts.withColumnsRenamed(
            {"flow_t": TONNES, "opening_t": "landings"}
        )
        return reconcile_totals(finest_accounts, finest_accounts)

    def control_totals(self) -> DataFrame:
        """Return the total balance after each stage and the tonnes requiring disaggregation."""
        needs_split = (
            col("is_finest") & (col(RANK) != SPECIES) & (col(SOURCE) != UNKNOWN_COUNTRY)
        )
        return self.accounts.agg(
            *(total(f"{stage}_t").alias(f"ledger_{stage}") for stage in self.stages),
            total("flow_t", needs_split).alias("to_disaggregate"),
            total("flow_t", col(RANK) == UNRANKED).alias(UNRANKED),
        ).unpivot([], None, "metric", "tonnes")

    def source_totals(self) -> DataFrame:
        """Break down each source's flow and landings tonnes by allocation outcome.

        A name with two ranks is split at both; ``recounted_t`` is the double-counted tonnage.
        """
        is_finest = col("is_finest")
        is_unallocated = expr(self._is_unserved)
        is_unranked = col(RANK) == UNRANKED
        return self.accounts.groupBy(*self.keys).agg(
            total("flow_t", is_finest).alias("flow_t"),
            total("flow_t", ~is_finest).alias("recounted_t"),
            total("flow_t", ~(is_unallocated | is_unranked)).alias("allocated_t"),
            total("flow_t", is_unallocated).alias("unallocated_t"),
            total("flow_t", is_unranked).alias("unranked_t"),
            total("opening_t").alias("landings_t"),
            total(self._closing).alias("latent_t"),
        )

    @property
    def _closing(self) -> str:
        return f"{self.ranks[-1]}_t"

    @property
    def _is_unserved(self) -> str:
        no_stock_conditions = (
            f"({RANK} = '{rank}' AND {rank}_stock IS NULL)" for rank in self.ranks[1:]
        )
        return f"flow_t IS NOT NULL AND ({' OR '.join(no_stock_conditions) or 'false'})"


def _open_accounts(
    mean_flows: DataFrame,
    landings: DataFrame,
    checklist: DataFrame,
    keys: Sequence[str],
    ranks: Sequence[str],
) -> DataFrame:
    """Build the accounts and apply the species stage, which debits only an account's own flows."""
    totals = full_outer_totals(
        mean_flows.selectExpr(*keys, NAME, f"{TONNES} AS flow_t"),
        landings.select(*keys, NAME, "landings"),
        [*keys, NAME],
    )
    opening_balance = "if(is_finest, landings, NULL)"
    return split_by_rank(totals, checklist, ranks).selectExpr(
        *keys,
        NAME,
        RANK,
        "is_finest",
        "flow_t",
        f"{opening_balance} AS opening_t",
        f"{_balance_after_debit_sql(opening_balance, opening_balance, _flow_at_rank_sql(SPECIES))} AS {SPECIES}_t",
        f"if({RANK} = '{UNRANKED}', {NAME}, NULL) AS _stray",
        *(
            f"if({RANK} = '{rank}', {NAME}, lineage[{level}]) AS {rank}_taxon"
            for level, rank in enumerate(ranks[1:], start=1)
        ),
    )


def _flow_at_rank_sql(rank: str) -> str:
    return f"if({RANK} = '{rank}', coalesce(flow_t, 0), 0)"


def _eligible_balance_sql(prev_rank: str, rank: str) -> str:
    """Return SQL for the balance a species contributes at ``rank``; null for other accounts."""
    return f"if({RANK} = '{SPECIES}' AND {rank}_taxon IS NOT NULL, {prev_rank}_t, NULL)"


def _balance_after_debit_sql(balance: str, stock: str, debit: str) -> str:
    remaining_fraction = f"(1 - {debit} / {stock})"
    return f"if({remaining_fraction} > {BALANCE_TOLERANCE}, {balance} * {remaining_fraction}, NULL)"
