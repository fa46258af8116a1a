"""Data quality checks for a release and its lookup tables."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    nanvl,
    struct,
    when,
)

from tradeflow.columns import (
    CHANNEL,
    CONSUMER,
    EDITION,
    END_USE,
    EXPORTER,
    NAME,
    SOURCE,
    TONNES,
    YEAR,
)
from tradeflow.functions.aggregates import percent, total
from tradeflow.functions.channels import DIRECT, DOMESTIC, INDIRECT, is_foreign
from tradeflow.functions.years import in_period
from tradeflow.operators.joins import add_membership_flag, full_outer_totals
from tradeflow.operators.taxonomy import LINEAGE
from tradeflow.study import STUDY_PERIOD, UNKNOWN_COUNTRY, Period

REPEAT = "repeat"
RULES = (
    "missing_label",
    "year_range",
    "channel",
    "exporter",
    "country",
    "taxon",
    "tonnes",
    REPEAT,
)

_REQUIRED_COLUMNS = (YEAR, EDITION, END_USE, SOURCE, CONSUMER, NAME)
_COUNTRY_COLUMNS = (SOURCE, EXPORTER, CONSUMER)


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, row count and null count.

    NaN is counted as null, matching how the jobs read it.
    """

    def count_non_null(name: str, data_type: str) -> Column:
        value = df[f"`{name}`"]
        return count(
            nanvl(value, lit(None)) if data_type in ("float", "double") else value
        )

    n_rows = count("*")
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            n_rows.alias("n_rows"),
            (n_rows - count_non_null(name, data_type)).alias("n_null"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def find_invalid_flows(
    flows: DataFrame,
    taxa: DataFrame,
    countries: DataFrame,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Return the distinct rows that fail validation, with ``n_copies`` and ``broken_rules``.

    Duplicates are collapsed into a count, so a heavily duplicated row yields one output row.
    """
    rows = flows.groupBy(*flows.columns).agg(count("*").alias("n_copies"))
    rows = add_membership_flag(rows, NAME, taxa.select(NAME), "known_taxon")
    for column in _COUNTRY_COLUMNS:
        rows = add_membership_flag(
            rows, column, countries.select("iso3c"), f"known_{column}"
        )
    invalid_country_flags = (
        (col(column) != UNKNOWN_COUNTRY) & ~col(f"known_{column}")
        for column in _COUNTRY_COLUMNS
    )
    violations = {
        "missing_label": reduce(operator.or_, map(isnull, _REQUIRED_COLUMNS)),
        "year_range": ~in_period(period),
        "channel": isnull(CHANNEL) | ~col(CHANNEL).isin(DOMESTIC, DIRECT, INDIRECT),
        "exporter": is_foreign() & isnull(EXPORTER),
        "country": reduce(operator.or_, invalid_country_flags),
        "taxon": isnotnull(NAME) & ~col("known_taxon"),
        "tonnes": isnull(TONNES) | (col(TONNES) < 0),
        REPEAT: col("n_copies") > 1,
    }
    broken_rules = array_compact(
        array(*(when(violations[rule], rule) for rule in RULES))
    )
    return rows.where(reduce(operator.or_, violations.values())).select(
        *flows.columns, "n_copies", broken_rules.alias("broken_rules")
    )


def summarize_violations(invalid_flows: DataFrame) -> DataFrame:
    """Return the failing row count and tonnes per rule. A first occurrence is not a duplicate."""

    def summarize_rule(rule: str) -> Column:
        is_violation = array_contains("broken_rules", rule)
        n_rows = col("n_copies") - int(rule == REPEAT)
        return struct(
            lit(rule).alias("rule_name"),
            coalesce(F.sum(when(is_violation, n_rows)), lit(0)).alias("n_rows"),
            total(n_rows * col(TONNES), is_violation).alias("tonnes"),
        )

    return invalid_flows.agg(array(*map(summarize_rule, RULES)).alias("rules")).select(
        inline("rules")
    )


def find_duplicate_keys(
    df: DataFrame, key: Column, compare_columns: Sequence[Column | str]
) -> DataFrame:
    """Return duplicate non-null keys, flagging those whose rows differ in ``compare_columns``."""
    values = struct(*compare_columns)
    return (
        df.where(key.isNotNull())
        .groupBy(key.alias(NAME))
        .agg(
            count("*").alias("n_rows"),
            (F.min(values) != F.max(values)).alias("conflicting"),
        )
        .where("n_rows > 1")
    )


def find_duplicate_lookup_names(
    taxa: DataFrame, taxonomy: DataFrame, risk_status: DataFrame
) -> DataFrame:
    """Return the duplicate names in each lookup table, using the same join keys as the jobs."""
    duplicates = {
        "taxa": find_duplicate_keys(taxa, col(NAME), taxa.drop(NAME).columns),
        "taxonomy": find_duplicate_keys(
            taxonomy, lower("species_binomial"), [*map(lower, LINEAGE)]
        ),
        "risk_status": find_duplicate_keys(risk_status, lower("species"), ["status"]),
    }
    tagged = (
        df.select(lit(name).alias("table_name"), "*") for name, df in duplicates.items()
    )
    return reduce(DataFrame.union, tagged)


def reconcile_production(
    production: DataFrame, flows: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return reported production, traced flow tonnes and percent traced per country and year."""

    def select_tonnes(
        df: DataFrame, country_column: str, value_column: str, alias: str
    ) -> DataFrame:
        return df.where(in_period(period)).select(
            col(country_column).alias("country"),
            YEAR,
            coalesce(value_column, lit(0.0)).alias(alias),
        )

    return full_outer_totals(
        select_tonnes(production, "country_iso3c", "live_weight_t", "production_t"),
        select_tonnes(flows, SOURCE, TONNES, "flow_t"),
        ["country", YEAR],
    ).withColumn("traced_share", percent("flow_t", "production_t"))
