"""Cohorts: the sets of scientific names that define the study group and its case studies.

A cohort is a DataFrame with a single non-null column, ``sciname``. Duplicates are allowed because
cohorts are only used for membership tests.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, lit

from tradeflow import study
from tradeflow.columns import NAME
from tradeflow.runtime.sizing import broadcast_if_small


def named_cohort(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Build a cohort from an explicit list of names."""
    return spark.range(0, 1, numPartitions=1).select(
        explode(lit(list(names))).alias(NAME)
    )


def taxon_cohort(
    taxa: DataFrame, predicate: Column, extra_names: Sequence[str] = ()
) -> DataFrame:
    """Build a cohort from the taxa matching ``predicate``, plus any ``extra_names``."""
    members = taxa.where(predicate & isnotnull(NAME)).select(NAME)
    return (
        members.union(named_cohort(taxa.sparkSession, extra_names))
        if extra_names
        else members
    )


def sharks_and_rays(taxa: DataFrame) -> DataFrame:
    """Return the study cohort. Its class has no superclass in ``taxa``, so it is added by name."""
    return taxon_cohort(
        taxa, col("superclass") == study.STUDY_SUPERCLASS, [study.STUDY_CLASS]
    )


def skates_by_name(taxa: DataFrame) -> DataFrame:
    """Return the cohort of taxa whose common name contains the skate keyword."""
    return taxon_cohort(taxa, col("common_name").contains(study.SKATE_KEYWORD))


def skates_by_order(taxa: DataFrame) -> DataFrame:
    """Return the skate order cohort from either the release's taxa or the cleaned checklist."""
    return taxon_cohort(taxa, col("taxon_order") == study.SKATE_ORDER)


def fish_and_chips(taxa: DataFrame) -> DataFrame:
    """Return the cohort of small sharks commonly sold as fish and chips."""
    return taxon_cohort(taxa, col("genus").isin(*study.FISH_AND_CHIPS_GENERA))


def cohort_rows(df: DataFrame, cohort: DataFrame, key: str = NAME) -> DataFrame:
    """Filter to rows whose ``key`` is in the cohort, without adding or removing duplicates."""
    members = broadcast_if_small(cohort.toDF("_member"))
    return df.join(members, col(key) == col("_member"), "left_semi")


def list_members(cohorts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per distinct (cohort, name) pair."""
    tagged_dfs = (
        cohort.select(lit(tag).alias("cohort"), NAME) for tag, cohort in cohorts.items()
    )
    return reduce(DataFrame.union, tagged_dfs).distinct()
