"""DuckDB reference SQL for the queries in ``split``.

Disaggregation is computed explicitly: each rank's flows are allocated to species, then summed and
subtracted from the ledger. This validates the ledger's optimization of scaling whole taxa.
"""

from tradeflow.plans.charts_sql import strict_sum
from tradeflow.plans.releases_sql import CHECKLIST, EXTRACT_FLOWS, MERGE_FLOW_REVISIONS

ROUTE = "source_country_iso3c, exporter_iso3c, consumer_iso3c, consumption_source"

# Maps each taxonomic rank to its checklist column.
_RANK_COLUMNS = {
    "species": "sciname",
    "genus": "genus",
    "family": "family",
    "order": "taxon_order",
    "superorder": "superorder",
    "class": "taxon_class",
}
_RANKS = ["species", "genus", "family", "order", "class"]


def _rank_members_sql(ranks: list[str]) -> str:
    """Build SQL returning one row per species and rank with a non-null taxon name."""
    return "\nUNION ALL ".join(
        f"""SELECT {level} AS level, '{rank}' AS taxon_rank, {_RANK_COLUMNS[rank]} AS taxon,
            sciname AS species
        FROM checklist WHERE {_RANK_COLUMNS[rank]} IS NOT NULL"""
        for level, rank in enumerate(ranks)
    )


def _stage(previous: str, rank: str) -> str:
    rank_col = _RANK_COLUMNS[rank]
    allocation_sql = f"""
    SELECT r.*, w.species, w.prop FROM ranked r JOIN weights_{rank} w
    ON r.source_country_iso3c IS NOT DISTINCT FROM w.source AND r.sciname = w.taxon"""
    if rank == "species":
        allocation_sql = (
            "SELECT *, sciname AS species, CAST(1 AS DOUBLE) AS prop FROM ranked r"
        )
    return f"""
weights_{rank} AS MATERIALIZED (
    SELECT source, '{rank}' AS taxon_rank, {rank_col} AS taxon, sciname AS species,
        balance / sum(balance) OVER (PARTITION BY source, {rank_col}) AS prop
    FROM ledger_{previous} WHERE {rank_col} IS NOT NULL),
pieces_{rank} AS MATERIALIZED ({allocation_sql} WHERE r.taxon_rank = '{rank}'),
ledger_{rank} AS MATERIALIZED (
    SELECT l.* REPLACE (l.balance - coalesce(debit, 0) AS balance)
    FROM ledger_{previous} l LEFT JOIN (
        SELECT source_country_iso3c, species, sum(consumption_live_t * prop) AS debit
        FROM pieces_{rank} GROUP BY ALL) d
    ON l.source IS NOT DISTINCT FROM d.source_country_iso3c AND l.sciname = d.species
    WHERE l.balance - coalesce(debit, 0) > 1e-9 * l.balance)"""


def _union_all(template: str, names: list[str]) -> str:
    return " UNION ALL ".join(template.format(name) for name in names)


def split_steps(
    min_flow_t: float = 1,
    min_landings_t: float = 0.1,
    ranks: list[str] = _RANKS,
    extract: str = EXTRACT_FLOWS,
) -> str:
    """Build a ``WITH`` clause with a CTE for each intermediate disaggregation table."""
    return f"""
WITH checklist AS MATERIALIZED ({CHECKLIST}),
members AS MATERIALIZED ({_rank_members_sql(ranks)}),
finest AS (SELECT taxon, arg_min(taxon_rank, level) AS taxon_rank FROM members GROUP BY taxon),
mean_flows AS MATERIALIZED (
    SELECT * FROM (
        SELECT {ROUTE}, sciname, {strict_sum("consumption_live_t")} / 8 AS consumption_live_t
        FROM ({extract}) WHERE year BETWEEN 2012 AND 2019 GROUP BY ALL)
    WHERE consumption_live_t >= {min_flow_t}),
ranked AS MATERIALIZED (
    SELECT {ROUTE}, sciname, coalesce(taxon_rank, 'unranked') AS taxon_rank, consumption_live_t
    FROM mean_flows LEFT JOIN (SELECT DISTINCT taxon, taxon_rank FROM members) ON sciname = taxon),
ledger_opening AS MATERIALIZED (
    SELECT * FROM (
        SELECT country AS source, lower(species) AS sciname, sum(landings) AS balance
        FROM landings WHERE landings >= {min_landings_t} GROUP BY ALL)
    LEFT JOIN checklist USING (sciname)),
{",".join(map(_stage, ["opening", *ranks], ranks))},
weights AS ({_union_all("FROM weights_{}", ranks[1:])}),
allocated AS MATERIALIZED (
    SELECT {ROUTE}, sciname AS reported_name, taxon_rank, species AS sciname, prop,
        consumption_live_t * prop AS consumption_live_t
    FROM ({_union_all("FROM pieces_{}", ranks)})),
unallocated AS (
    SELECT r.* FROM ranked r ANTI JOIN weights w
    ON r.source_country_iso3c IS NOT DISTINCT FROM w.source AND r.sciname = w.taxon
        AND r.taxon_rank = w.taxon_rank
    WHERE r.taxon_rank NOT IN ('species', 'unranked')),
latent AS (
    SELECT source AS source_country_iso3c, CAST(NULL AS VARCHAR) AS exporter_iso3c,
        source AS consumer_iso3c, 'domestic' AS consumption_source, sciname,
        balance AS consumption_live_t, 'added from latent landings' AS data_source
    FROM ledger_{ranks[-1]})
"""


SPLIT = split_steps()

NORMALIZE_TAXONOMY = CHECKLIST

PREPARE_LANDINGS = f"""{SPLIT}
SELECT source AS source_country_iso3c, sciname, balance AS landings,
    genus, family, taxon_order, superorder, taxon_class
FROM ledger_opening
"""

AVERAGE_FLOWS = f"{SPLIT} FROM mean_flows"

SPLIT_BY_RANK = f"{SPLIT} FROM ranked"

ALLOCATE_CASCADE = f"{SPLIT} FROM allocated"

UNALLOCATED_FLOWS = f"{SPLIT} FROM unallocated"

LATENT_FLOWS = f"{SPLIT} FROM latent"

RESOLVE_FLOWS = f"""{SPLIT}
SELECT {ROUTE}, sciname, consumption_live_t, 'disaggregated' AS data_source FROM allocated
UNION ALL FROM latent
"""

REFRESH_RESOLVED_FLOWS = f"""
WITH merged AS MATERIALIZED ({MERGE_FLOW_REVISIONS})
FROM (WITH flows AS (FROM merged) FROM ({RESOLVE_FLOWS}))
"""

_BALANCES = """
SELECT '{0}' AS stage, source AS source_country_iso3c, sciname, balance AS balance_t FROM ledger_{0}
"""

BALANCES_BY_STAGE = SPLIT + _union_all(_BALANCES, ["opening", *_RANKS])

RECONCILE_TOTALS = f"""{SPLIT}
SELECT coalesce(source_country_iso3c, source) AS source_country_iso3c, flow_total, landings_total,
    abs(flow_total - landings_total) AS diff
FROM (SELECT source_country_iso3c, sum(consumption_live_t) AS flow_total FROM mean_flows GROUP BY 1)
FULL JOIN (SELECT source, sum(balance) AS landings_total FROM ledger_opening GROUP BY 1)
ON source IS NOT DISTINCT FROM source_country_iso3c
"""

REPORTING_RESOLUTION = f"""{SPLIT}
SELECT *, 100 * tonnes / nullif(sum(tonnes) OVER (PARTITION BY year, source_country_iso3c), 0)
    AS share
FROM (
    SELECT year, source_country_iso3c, coalesce(taxon_rank, 'unranked') AS taxon_rank,
        coalesce(sum(consumption_live_t), 0) AS tonnes
    FROM ({EXTRACT_FLOWS}) LEFT JOIN finest ON sciname = taxon GROUP BY ALL)
"""

_LEDGER_TOTAL = (
    "SELECT 'ledger_{0}' AS metric, coalesce(sum(balance), 0) AS tonnes FROM ledger_{0}"
)

ALLOCATION_AUDIT = f"""{SPLIT}
{_union_all(_LEDGER_TOTAL, ["opening", *_RANKS])}
UNION ALL SELECT 'to_disaggregate', coalesce(sum(consumption_live_t), 0) FROM mean_flows
WHERE sciname NOT IN (SELECT sciname FROM checklist) AND source_country_iso3c <> 'unknown'
UNION ALL SELECT 'unranked', coalesce(sum(consumption_live_t), 0) FROM ranked
WHERE taxon_rank = 'unranked'
"""

_SOURCE_TOTALS = """
SELECT source_country_iso3c, sum(if(kind = 'flow', t, 0)) AS flow_t,
    sum(if(kind = 'recounted', t, 0)) AS recounted_t,
    sum(if(kind = 'allocated', t, 0)) AS allocated_t,
    sum(if(kind = 'unallocated', t, 0)) AS unallocated_t,
    sum(if(kind = 'unranked', t, 0)) AS unranked_t,
    sum(if(kind = 'landings', t, 0)) AS landings_t, sum(if(kind = 'latent', t, 0)) AS latent_t
FROM (
    SELECT 'flow' AS kind, source_country_iso3c, consumption_live_t AS t FROM mean_flows
    UNION ALL SELECT 'recounted', source_country_iso3c, consumption_live_t
    FROM ranked r JOIN finest f ON sciname = taxon AND r.taxon_rank <> f.taxon_rank
    UNION ALL SELECT 'allocated', source_country_iso3c, consumption_live_t FROM allocated
    UNION ALL SELECT 'unallocated', source_country_iso3c, consumption_live_t FROM unallocated
    UNION ALL SELECT taxon_rank, source_country_iso3c, consumption_live_t FROM ranked
    UNION ALL SELECT 'landings', source, balance FROM ledger_opening
    UNION ALL SELECT 'latent', source, balance FROM ledger_class)
GROUP BY ALL
"""

ALLOCATION_BALANCE = SPLIT + _SOURCE_TOTALS

ALLOCATION_SENSITIVITY = "\nUNION ALL ".join(
    f"""SELECT CAST({min_flow} AS DOUBLE) AS min_flow_t,
        CAST({min_landings} AS DOUBLE) AS min_landings_t,
        source_country_iso3c, allocated_t, unallocated_t, latent_t
    FROM ({split_steps(min_flow, min_landings)} {_SOURCE_TOTALS})"""
    for min_flow in (0.1, 1, 10)
    for min_landings in (0.1, 1)
)

RESOLVE_ANNUAL_FLOWS = f"""{SPLIT}
SELECT year, source_country_iso3c, consumer_iso3c, coalesce(w.species, e.sciname) AS sciname,
    coalesce(f.taxon_rank = 'species' OR w.species IS NOT NULL, false) AS resolved,
    sum(consumption_live_t * coalesce(prop, 1)) AS tonnes
FROM ({EXTRACT_FLOWS}) e LEFT JOIN finest f ON e.sciname = f.taxon
LEFT JOIN weights w ON w.source IS NOT DISTINCT FROM source_country_iso3c
    AND w.taxon = f.taxon AND w.taxon_rank = f.taxon_rank
WHERE consumption_live_t > 0 GROUP BY ALL
"""

REALLOCATE_UPWARD = f"""{SPLIT},
leftover AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM (
        SELECT source_country_iso3c, sciname AS reported_name, taxon_rank,
            sum(consumption_live_t) AS t
        FROM unallocated GROUP BY ALL)),
wider AS (
    SELECT DISTINCT id, source_country_iso3c, up.level, up.taxon
    FROM leftover g JOIN members own ON own.taxon = reported_name AND own.taxon_rank = g.taxon_rank
    JOIN members up ON up.species = own.species AND up.level >= own.level),
candidates AS (
    SELECT id, kin.taxon_rank AS used_rank, l.sciname, balance
    FROM wider JOIN members kin USING (level, taxon)
    JOIN ledger_opening l
    ON l.sciname = kin.species AND l.source IS NOT DISTINCT FROM source_country_iso3c
    QUALIFY level = min(level) OVER (PARTITION BY id))
SELECT source_country_iso3c, reported_name, taxon_rank, used_rank, sciname,
    t * coalesce(balance / sum(balance) OVER (PARTITION BY id), 1) AS tonnes
FROM leftover LEFT JOIN candidates USING (id)
"""

_OUTCOMES = """
SELECT '{0}' AS rank_list, source_country_iso3c, outcome, sciname, sum(t) AS tonnes
FROM (
    SELECT source_country_iso3c, 'allocated' AS outcome, sciname, consumption_live_t AS t
    FROM allocated
    UNION ALL SELECT source_country_iso3c, 'unallocated', sciname, consumption_live_t
    FROM unallocated
    UNION ALL SELECT source_country_iso3c, 'unranked', sciname, consumption_live_t
    FROM ranked WHERE taxon_rank = 'unranked'
    UNION ALL SELECT source_country_iso3c, 'latent', sciname, consumption_live_t FROM latent)
GROUP BY ALL
"""

_RANK_LISTS = {
    "to_family": _RANKS[:3],
    "standard": _RANKS,
    "with_superorder": list(_RANK_COLUMNS),
}

RESOLVE_WITH_RANKS = "\nUNION ALL ".join(
    f"FROM ({split_steps(ranks=ranks)} {_OUTCOMES.format(label)})"
    for label, ranks in _RANK_LISTS.items()
)

RESOLVED_RELEASE_CHANGES = f"""
SELECT *, new_t - old_t AS change_t
FROM (
    SELECT source_country_iso3c, sciname, data_source,
        sum(if(is_new, 0, consumption_live_t)) AS old_t,
        sum(if(is_new, consumption_live_t, 0)) AS new_t
    FROM (
        SELECT *, false AS is_new FROM ({RESOLVE_FLOWS})
        UNION ALL SELECT *, true FROM ({REFRESH_RESOLVED_FLOWS}))
    GROUP BY ALL)
WHERE abs(new_t - old_t) > 1e-6 * greatest(old_t, new_t)
"""

# Expected revision log rows for a month, given only the revisions received by the end of it.
CORRECTED_SOURCE_FIGURES = f"""
SELECT source_country_iso3c, count(*) FILTER (data_source IS NULL) AS n_flows,
    coalesce(sum(consumption_live_t) FILTER (data_source IS NULL), 0) AS flow_t,
    coalesce(sum(consumption_live_t) FILTER (data_source = 'disaggregated'), 0) AS disaggregated_t,
    coalesce(sum(consumption_live_t) FILTER (data_source <> 'disaggregated'), 0) AS latent_t
FROM (FROM ({MERGE_FLOW_REVISIONS}) UNION ALL BY NAME FROM ({REFRESH_RESOLVED_FLOWS}))
GROUP BY ALL
"""
