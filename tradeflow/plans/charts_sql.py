"""DuckDB SQL builders for the chart tables, used by the other SQL modules.

Input queries provide a ``chart`` column, the label columns each builder lists, and the value ``t``.
"""


def strict_sum(value: str, predicate: str = "true") -> str:
    """Build a sum expression that is null if any value is null, and 0 if no rows match."""
    return f"""CASE WHEN count(*) FILTER (({predicate}) AND {value} IS NULL) = 0
        THEN coalesce(sum({value}) FILTER ({predicate}), 0) END"""


def merged_label(label: str, cutoff: float | str) -> str:
    """Build an expression that maps labels below a ``cutoff`` share of their chart to 'Other'."""
    return f"""CASE WHEN {label} IS NOT NULL
        AND sum(coalesce(t, 0)) OVER (PARTITION BY chart, {label})
            < {cutoff} * sum(coalesce(t, 0)) OVER (PARTITION BY chart)
        THEN 'Other' ELSE {label} END"""


def series(query: str, stacked: str = "true") -> str:
    """Build SQL for ``chart, year, label, tonnes`` from ``chart, cutoff, year, label, t``."""
    return f"""
WITH merged AS MATERIALIZED (
    SELECT chart, year, {merged_label("label", "cutoff")} AS label, t
    FROM ({query}) AS given(chart, cutoff, year, label, t))
SELECT chart, year, label, coalesce(sum(t), 0) AS tonnes FROM (
    FROM merged
    UNION ALL SELECT chart, year, label, 0
    FROM (SELECT DISTINCT chart, year FROM merged)
    JOIN (SELECT DISTINCT chart, label FROM merged) USING (chart) WHERE {stacked})
GROUP BY ALL"""


def ranking(query: str, top_n: int | str) -> str:
    """Build SQL for the top N labels per chart from ``chart, label, segment, t``.

    The output columns are ``chart, label, segment, tonnes, total_t, position``.
    """
    return f"""
WITH cells AS MATERIALIZED (
    SELECT chart, label, segment, coalesce(sum(t), 0) AS tonnes
    FROM ({query}) AS given(chart, label, segment, t) GROUP BY ALL),
places AS (
    SELECT chart, label, sum(tonnes) AS total_t, CAST(row_number() OVER (
        PARTITION BY chart ORDER BY sum(tonnes) DESC, label NULLS LAST) AS INTEGER) AS position
    FROM cells GROUP BY chart, label)
SELECT c.*, total_t, position
FROM cells c JOIN places p ON c.chart = p.chart AND c.label IS NOT DISTINCT FROM p.label
WHERE position <= {top_n}"""


def paths(query: str, cutoff: float = 0.03) -> str:
    """Build SQL that sums ``t`` as ``tonnes`` by ``chart, origin, producer, consumer``."""
    return f"""
SELECT chart, origin, producer, consumer, coalesce(sum(t), 0) AS tonnes FROM (
    SELECT chart, {merged_label("origin", cutoff)} AS origin,
        {merged_label("producer", cutoff)} AS producer,
        {merged_label("consumer", cutoff)} AS consumer, t
    FROM ({query}) AS given(chart, origin, producer, consumer, t))
GROUP BY ALL"""


def faceted_series(query: str, n_facets: int) -> str:
    """Build SQL for ``facet, year, label, tonnes`` from ``facet, year, label, t``."""
    return f"""
WITH given(facet, year, label, t) AS MATERIALIZED ({query}),
kept AS (
    SELECT facet, 1 AS chart FROM given
    GROUP BY facet ORDER BY coalesce(sum(t), 0) DESC, facet NULLS LAST LIMIT {n_facets}),
merged AS (
    SELECT given.facet, year, {merged_label("label", 0.05)} AS label, t
    FROM given JOIN kept ON given.facet IS NOT DISTINCT FROM kept.facet),
years AS (SELECT facet, unnest((SELECT list(DISTINCT year) FROM merged)) AS year FROM kept)
SELECT facet, year, label, coalesce(sum(t), 0) AS tonnes FROM (
    FROM merged
    UNION ALL SELECT facet, year, unnest((SELECT list(DISTINCT label) FROM merged)), 0 FROM years)
GROUP BY ALL"""
