"""Network analysis of trade between countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from tradeflow.columns import CONSUMER, EXPORTER, NAME, SOURCE, TONNES, YEAR
from tradeflow.functions.channels import is_foreign
from tradeflow.operators.graphs import connected_components, pagerank
from tradeflow.operators.views import View, stack_views
from tradeflow.study import UNKNOWN_COUNTRY


def trade_centrality(flows: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each country's PageRank in each year's shipment network, weighted by tonnes.

    Each flow has two legs: source to exporter and exporter to consumer. Every leg between two
    different countries becomes an edge, so intermediaries get credit for re-exports.
    """
    legs = {
        "to_exporter": View(src=SOURCE, dst=EXPORTER),
        "to_consumer": View(src=EXPORTER, dst=CONSUMER),
    }
    edges = (
        stack_views(
            flows.where(is_foreign() & (col(TONNES) > 0)), "leg", legs, [YEAR, TONNES]
        )
        .where("src != dst")
        .groupBy(YEAR, "src", "dst")
        .agg(F.sum(TONNES).alias("weight"))
    )
    return pagerank(edges, [YEAR], damping).withColumnRenamed("node", "country")


def connected_markets(resolved: DataFrame, min_tonnes: float = 1.0) -> DataFrame:
    """Find the connected components of each species' trade network.

    Two countries share an edge if their trade in both directions totals at least ``min_tonnes``.
    Each ``market`` is identified by its minimum country code.
    """
    source, consumer = col(SOURCE), col(CONSUMER)
    is_valid_pair = (
        (source != consumer)
        & (source != UNKNOWN_COUNTRY)
        & (consumer != UNKNOWN_COUNTRY)
    )
    endpoints = (
        least(source, consumer).alias("src"),
        greatest(source, consumer).alias("dst"),
    )
    edges = (
        resolved.where(is_foreign() & is_valid_pair)
        .groupBy(NAME, *endpoints)
        .agg(F.round(F.sum(TONNES), 6).alias("tonnes"))
        .where(col("tonnes") >= min_tonnes)
        .drop("tonnes")
    )
    return connected_components(edges, [NAME]).toDF(
        NAME, "country", "market", "n_countries"
    )
