"""Species checklist normalization and taxonomic rank lookup."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    expr,
    get,
    isnotnull,
    lag,
    lit,
    lower,
    posexplode,
    row_number,
)

from tradeflow.columns import NAME, RANK, SOURCE, TONNES, YEAR
from tradeflow.functions.aggregates import percent, total
from tradeflow.functions.labels import recode
from tradeflow.operators.joins import join_lookup
from tradeflow.study import MERGED_ORDERS, RANK_COLUMNS, SPLIT_RANKS

SPECIES = SPLIT_RANKS[0]
COARSE_RANKS = SPLIT_RANKS[1:]
UNRANKED = "unranked"

# Checklist columns holding the higher taxa of each species.
LINEAGE = ("genus", "family", "taxon_order", "superorder", "taxon_class")


def normalize_taxonomy(
    taxonomy: DataFrame, order_mapping: Mapping[str, str] = MERGED_ORDERS
) -> DataFrame:
    """Lowercase names and recode orders to match the trade data, then deduplicate by species.

    For duplicate species, the row whose lineage sorts first (nulls last) is kept.
    """
    lineage = {column: lower(column) for column in LINEAGE}
    lineage["taxon_order"] = recode(lineage["taxon_order"], order_mapping)
    dedup_window = Window.partitionBy(NAME).orderBy(*map(asc_nulls_last, LINEAGE))
    return (
        taxonomy.where(isnotnull("species_binomial"))
        .withColumns({NAME: lower("species_binomial"), **lineage})
        .withColumn("_choice", row_number().over(dedup_window))
        .where("_choice = 1")
        .select(NAME, *LINEAGE)
    )


def name_ranks(checklist: DataFrame, ranks: Sequence[str] = SPLIT_RANKS) -> DataFrame:
    """Return one row per checklist name and rank; ``is_finest`` flags each name's lowest rank.

    For species, ``lineage`` lists the taxon name at each of ``ranks``. It is null for higher ranks.
    """
    lineages = checklist.select(
        array(*(RANK_COLUMNS[rank] for rank in ranks)).alias("lineage")
    )
    names = lineages.select("lineage", posexplode("lineage").alias("level", NAME))
    return (
        names.where(isnotnull(NAME))
        .withColumn(
            "previous", lag("level").over(Window.partitionBy(NAME).orderBy("level"))
        )
        .where("level IS DISTINCT FROM previous")
        .select(
            NAME,
            get(lit(list(ranks)), "level").alias(RANK),
            expr("previous IS NULL AS is_finest"),
            expr("CASE WHEN level = 0 THEN lineage END AS lineage"),
        )
    )


def split_by_rank(
    flows: DataFrame, checklist: DataFrame, ranks: Sequence[str] = SPLIT_RANKS
) -> DataFrame:
    """Return one row per flow and matching rank, or a single ``unranked`` row if none matches.

    Adds the columns of :func:`name_ranks`; ``is_finest`` is true on exactly one row per flow.
    """
    ranked = join_lookup(flows, name_ranks(checklist, ranks), [NAME], "left")
    return ranked.fillna({RANK: UNRANKED, "is_finest": True})


def reporting_resolution(flows: DataFrame, checklist: DataFrame) -> DataFrame:
    """Compute the tonnes and percentage of catch reported at each rank, per year and source."""
    total_catch = F.sum("tonnes").over(Window.partitionBy(YEAR, SOURCE))
    return (
        split_by_rank(flows, checklist)
        .where("is_finest")
        .groupBy(YEAR, SOURCE, RANK)
        .agg(total(TONNES).alias("tonnes"))
        .withColumn("share", percent("tonnes", total_catch))
    )
