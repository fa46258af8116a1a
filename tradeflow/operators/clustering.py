"""Cluster producers by the taxonomic family composition of their catch."""

from __future__ import annotations

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    from_json,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from tradeflow.columns import NAME, SOURCE, TONNES
from tradeflow.operators.joins import join_lookup
from tradeflow.runtime.scratch import materialize
from tradeflow.study import UNKNOWN_COUNTRY

# K-means samples initial centroids per partition, so fixed partitioning makes it reproducible.
_FIT_PARTITIONS = 4
_MAX_ITERATIONS = 500
_MAX_STARTS = 20


def cluster_producers(
    resolved: DataFrame, checklist: DataFrame, k: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each known source to one of ``k`` k-means clusters based on its family profile.

    ``distance`` is the Euclidean distance to the centroid. Clusters are numbered in order of their
    minimum source code. There are fewer than ``k`` only if there are fewer distinct profiles.
    """
    profiles = materialize(family_profiles(resolved, checklist), "profiles")
    centroids = from_json(
        lit(json.dumps(_fit_centroids(profiles, k, seed))), "array<array<double>>"
    )

    def score_centroid(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda a, b: (a - b) ** 2)
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("distance"), index.alias("centre"))

    nearest = array_min(transform(centroids, score_centroid)).alias("nearest")
    assignments = profiles.select(SOURCE, "tonnes", nearest).select(
        SOURCE, "tonnes", "nearest.*"
    )
    min_sources = (
        assignments.groupBy("centre").agg(F.min(SOURCE).alias("least")).orderBy("least")
    )
    centroid_order = lit([row.centre for row in min_sources.take(k)]).cast("array<int>")
    cluster_no = (
        array_position(centroid_order, col("centre")).cast("int").alias("cluster_no")
    )
    return assignments.select(SOURCE, "tonnes", cluster_no, "distance")


def family_profiles(resolved: DataFrame, checklist: DataFrame) -> DataFrame:
    """Return each source's ``tonnes`` and a ``profile`` array of fractions per checklist family.

    Fractions are rounded so that equal profiles compare equal regardless of summation order.
    """
    families = checklist.select(NAME, "family").dropna()
    sorted_families = families.select(sort_array(collect_set("family"))).scalar()

    def get_family_fraction(family: Column) -> Column:
        family_tonnes = coalesce(try_element_at("by_family", family), lit(0.0))
        return F.round(family_tonnes / col("tonnes"), 12)

    return (
        join_lookup(resolved.where(col(SOURCE) != UNKNOWN_COUNTRY), families, [NAME])
        .groupBy(SOURCE, "family")
        .agg(F.sum(TONNES).alias(TONNES))
        .groupBy(SOURCE)
        .agg(
            F.sum(TONNES).alias("tonnes"),
            map_from_entries(collect_list(struct("family", TONNES))).alias("by_family"),
        )
        .withColumn("axis", sorted_families)
        .select(
            SOURCE, "tonnes", transform("axis", get_family_fraction).alias("profile")
        )
    )


def _fit_centroids(profiles: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit up to ``k`` centroids, retrying with a new seed on non-convergence or an empty cluster."""
    distinct_profiles = profiles.select("profile").distinct().take(k + 1)
    if len(distinct_profiles) <= k:
        return sorted(row.profile for row in distinct_profiles)
    training_df = profiles.repartition(_FIT_PARTITIONS, SOURCE).sortWithinPartitions(
        SOURCE
    )
    training_df = training_df.select(array_to_vector(col("profile")).alias("features"))
    kmeans = KMeans(k=k, initSteps=4, tol=1e-12, maxIter=_MAX_ITERATIONS)
    for attempt in range(_MAX_STARTS):
        model = kmeans.setSeed(seed + attempt).fit(training_df)
        if model.summary.numIter < _MAX_ITERATIONS and all(model.summary.clusterSizes):
            return [centroid.tolist() for centroid in model.clusterCenters()]
    raise RuntimeError(f"k-means found no {k} settled clusters in {_MAX_STARTS} starts")
