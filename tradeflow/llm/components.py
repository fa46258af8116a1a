"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, when

from tradeflow.llm.rows import with_group_totals
from tradeflow.runtime.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is its component's minimum id.

    ``edge_list`` has two columns of node ids. Large-star and small-star steps (Kiveris et al.,
    2014) alternate until every component is a star. Both are salted to handle skew from
    high-degree nodes.
    """
    edges = edge_list.toDF("a", "b").where("a != b")
    edges = edges.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    while True:
        edges = materialize(_large_star(edges), "large-star")
        if edges.where("unsettled").isEmpty():
            return edges.selectExpr("high AS node", "low AS root")
        edges = materialize(_small_star(edges), "small-star")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    An edge is ``unsettled`` if it changed, or if its larger endpoint has another smaller neighbour.
    """
    adj = edges.selectExpr("stack(2, high, low, low, high) AS (node, peer)")
    is_lower = col("peer") < col("node")
    min_node = F.min(least("node", "peer"))
    n_lower = count_if(is_lower)
    adj = with_group_totals(
        adj, "node", ["peer"], min_node.alias("low"), n_lower.alias("n_lower")
    )
    return adj.where(
        ~is_lower | (col("n_lower") > 1) & (col("peer") == col("low"))
    ).select(
        greatest("node", "peer").alias("high"),
        "low",
        (col("n_lower") > 0).alias("unsettled"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    edges = with_group_totals(edges, "high", ["low"], F.min("low").alias("least"))
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return edges.select(high.alias("high"), col("least").alias("low")).distinct()
