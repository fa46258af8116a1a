"""Sketch-based summary statistics of a whole release, for workload sizing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from tradeflow.columns import (
    CHANNEL,
    CONSUMER,
    EDITION,
    EXPORTER,
    NAME,
    SOURCE,
    TONNES,
    YEAR,
)
from tradeflow.functions.channels import is_foreign
from tradeflow.functions.expressions import content_hash
from tradeflow.operators.joins import join_lookup
from tradeflow.runtime.sizing import materialize_if_large

# Sketches keep 2**14 hashes: exact up to that count, with a standard error of 0.8% beyond it.
_LOG_SKETCH_SIZE = 14

# An average bucket holds an eighth of the heavy-route threshold, so false positives are rare.
_BUCKETS_PER_HEAVY_ROUTE = 8


def size_quantiles(
    flows: DataFrame,
    percentiles: Sequence[int] = (1, 10, 50, 90, 99),
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate tonnage percentiles per edition and channel, to within ``rank_error`` in rank."""
    estimates = percentile_approx(
        TONNES, [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    return (
        flows.where(isnotnull(TONNES))
        .groupBy(EDITION, CHANNEL)
        .agg(count("*").alias("n_rows"), estimates.alias("estimates"))
        .withColumn("estimates", map_from_arrays(lit(list(percentiles)), "estimates"))
        .select("*", explode("estimates").alias("pct", "tonnes"))
        .select(EDITION, CHANNEL, "pct", "n_rows", "tonnes")
    )


def route_counts(flows: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct route and taxon counts per edition and year."""
    return flows.groupBy(EDITION, YEAR).agg(
        count("*").alias("n_rows"),
        _estimate_distinct_count(
            content_hash([SOURCE, EXPORTER, CONSUMER, NAME])
        ).alias("n_routes"),
        _estimate_distinct_count(when(isnotnull(NAME), xxhash64(NAME))).alias("n_taxa"),
    )


def heavy_routes(flows: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the (producer, consumer, taxon) routes with at least ``min_share`` of an edition's trade.

    There are too many routes to shuffle, so heavy hitters are found in two passes. The first sums
    tonnes per hash bucket, giving an upper bound for each route in it. The second aggregates only
    the routes in the few heavy buckets, so no heavy route is missed and its tonnes are exact.
    """
    route_columns = [SOURCE, CONSUMER, NAME]
    foreign_flows = flows.where(is_foreign() & isnotnull(EDITION) & (col(TONNES) > 0))
    n_buckets = int(_BUCKETS_PER_HEAVY_ROUTE / min_share)
    foreign_flows = foreign_flows.withColumn(
        "bucket", pmod(F.hash(*route_columns), lit(n_buckets))
    )
    heavy_buckets = materialize_if_large(
        foreign_flows.groupBy(EDITION, "bucket")
        .agg(F.sum(TONNES).alias("bound"))
        .withColumn(
            "least", F.sum("bound").over(Window.partitionBy(EDITION)) * min_share
        )
        .where("bound >= least")
    )
    return (
        join_lookup(foreign_flows, heavy_buckets, [EDITION, "bucket"])
        .groupBy(EDITION, *route_columns)
        .agg(F.sum(TONNES).alias("tonnes"), F.max("least").alias("least"))
        .where("tonnes >= least")
        .drop("least")
    )


def _estimate_distinct_count(hashes: Column) -> Column:
    """Estimate the distinct count with a theta sketch.

    The self-union trims the sketch to its smallest hashes, which makes the estimate independent of
    row order and duplicates.
    """
    sketch = theta_sketch_agg(hashes, _LOG_SKETCH_SIZE)
    return theta_sketch_estimate(theta_union(sketch, sketch, _LOG_SKETCH_SIZE))
