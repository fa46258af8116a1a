"""DuckDB SQL equivalents of the queries in ``species``."""

from tradeflow.plans.charts_sql import paths, ranking, strict_sum
from tradeflow.plans.releases_sql import (
    EXTRACT_FLOWS,
    FISH_AND_CHIPS_NAMES,
    IS_SHARK_FOOD,
    TAXON_COHORTS,
)
from tradeflow.plans.split_sql import (
    ALLOCATE_CASCADE,
    RESOLVE_ANNUAL_FLOWS,
    RESOLVE_FLOWS,
    split_steps,
)
from tradeflow.plans.trade_sql import (
    EXPORT_PERIOD_SUMMARY,
    FOOD,
    SHORT_NAMES,
    build_period_summary_sql,
    build_row_counts_sql,
)

SCORE_STATUS = """
SELECT lower(species) AS species, status,
    list_position(['LC', 'NT', 'VU', 'EN', 'CR'], status) - 1 AS rl_score
FROM risk_status r WHERE r.species IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(r.species) ORDER BY x DESC) = 1
"""

_RESOLVED = f"""
WITH resolved AS MATERIALIZED (SELECT *, {SHORT_NAMES} FROM ({RESOLVE_FLOWS})),
cases AS (
    FROM resolved JOIN ({TAXON_COHORTS}) USING (sciname)
    WHERE cohort IN ('skates_resolved', 'fish_and_chips', 'silky')),
assessed AS (
    SELECT *, if(rl_score IS NULL, NULL, status) AS category
    FROM resolved JOIN ({SCORE_STATUS}) ON species = sciname WHERE status IS NOT NULL)
"""

_BOARDS = f"""{_RESOLVED}
SELECT 'species', sciname, channel, t FROM resolved
UNION ALL SELECT 'producers', source, channel, t FROM resolved
UNION ALL SELECT 'provenance', source, data_source, t FROM resolved
UNION ALL SELECT 'consumers', consumer, channel, t FROM resolved
UNION ALL SELECT 'exporters', exporter, channel, t FROM resolved WHERE channel <> 'domestic'
UNION ALL SELECT 'producers_unresolved', source, channel, t FROM {FOOD}"""

LEAGUE_TABLES = f"""
SELECT * RENAME (chart AS board)
FROM ({ranking(_BOARDS, "if(c.chart IN ('species', 'consumers', 'exporters'), 15, 25)")})
"""

_CASE_BOARDS = f"""{_RESOLVED}
SELECT [cohort, 'species'], sciname, channel, t FROM cases
UNION ALL SELECT [cohort, 'consumers'], consumer, channel, t FROM cases
UNION ALL SELECT [cohort, 'producers'], source, channel, t FROM cases WHERE cohort = 'silky'"""

RESOLVED_CASE_RANKINGS = f"""
SELECT chart[1] AS cohort, chart[2] AS board, label, segment AS consumption_source,
    tonnes, total_t, position
FROM ({ranking(_CASE_BOARDS, 20)})
"""

_CASE_NODES = f"""{_RESOLVED}
SELECT cohort, sciname, source, consumer, t FROM cases
WHERE cohort <> 'silky' OR channel <> 'domestic'"""

RESOLVED_CASE_LINKS = f"""
WITH paths AS MATERIALIZED ({paths(_CASE_NODES)})
SELECT chart AS cohort, 1 AS link_no, origin AS from_node, producer AS to_node,
    sum(tonnes) AS tonnes
FROM paths GROUP BY ALL
UNION ALL SELECT chart, 2, producer, consumer, sum(tonnes) FROM paths GROUP BY ALL
"""

RETAINED_EXPORTED = f"""{_RESOLVED}
SELECT sciname, sum(if(abroad, t, 0)) AS exported, sum(if(channel = 'domestic', t, 0)) AS retained,
    sum(if(abroad OR channel = 'domestic', 0, t)) AS unclassified
FROM resolved GROUP BY sciname
"""

_TRADE_LINKS = f"""{_RESOLVED}
SELECT sciname, a, b FROM (
    SELECT sciname, unnest([source, consumer]) AS a, unnest([consumer, source]) AS b, t
    FROM resolved WHERE abroad AND source <> consumer AND 'unknown' NOT IN (source, consumer))
GROUP BY ALL HAVING round(sum(t), 6) >= 1"""

CONNECTED_MARKETS = f"""
WITH RECURSIVE links AS MATERIALIZED ({_TRADE_LINKS}),
reached(sciname, country, other) AS (
    SELECT DISTINCT sciname, a, a FROM links
    UNION SELECT sciname, country, b FROM reached JOIN links USING (sciname) WHERE a = other)
SELECT sciname, country, min(other) AS market, count(*) AS n_countries FROM reached GROUP BY ALL
"""

SPECIES_WITHOUT_STATUS = f"""{_RESOLVED}
SELECT sciname, CASE WHEN species IS NULL THEN 'unlisted' WHEN status IS NULL THEN 'no_status'
    ELSE 'unscored' END AS reason, status, sum(t) AS tonnes, count(DISTINCT source) AS n_sources
FROM resolved LEFT JOIN ({SCORE_STATUS}) ON species = sciname
WHERE sciname IS NOT NULL AND rl_score IS NULL GROUP BY ALL
"""

RISK_INDEX_PRODUCER = f"""{_RESOLVED}
SELECT source_country_iso3c, {strict_sum("rl_score * t")} / sum(t) AS rl_producer_score,
    sum(t) AS production_live_t
FROM assessed WHERE sciname IN ({FISH_AND_CHIPS_NAMES}) GROUP BY ALL
"""

RISK_INDEX_CONSUMER = f"""{_RESOLVED}
SELECT consumer_iso3c, {strict_sum("rl_score * t")} / sum(t) AS rl_consumer_score,
    sum(t) AS consumption_live_t
FROM assessed WHERE sciname IN ({FISH_AND_CHIPS_NAMES}) GROUP BY ALL
"""

RISK_COMPARISON = f"""
SELECT coalesce(source_country_iso3c, consumer_iso3c) AS country,
    rl_producer_score, production_live_t, rl_consumer_score, consumption_live_t
FROM ({RISK_INDEX_PRODUCER}) FULL JOIN ({RISK_INDEX_CONSUMER})
ON source_country_iso3c IS NOT DISTINCT FROM consumer_iso3c
"""

_SIDES = f"""{_RESOLVED}
SELECT 'consumer', consumer, category, t FROM assessed
UNION ALL SELECT 'producer', source, category, t FROM assessed"""

RISK_BREAKDOWN = f"""
SELECT chart AS side, label AS country, segment AS status,
    list_position(['CR', 'EN', 'VU', 'NT', 'LC'], segment) AS status_order,
    tonnes, total_t, position
FROM ({ranking(_SIDES, 20)})
"""

_SCOPES = f"""{_RESOLVED}
SELECT 'all', category, source, consumer, t FROM assessed
UNION ALL SELECT 'traded', category, source, consumer, t FROM assessed WHERE channel <> 'domestic'
"""

RISK_FLOW_PATHS = (
    f"SELECT * RENAME (chart AS scope, origin AS status) FROM ({paths(_SCOPES)})"
)

ANNUAL_RISK_INDEX = f"""
SELECT year, consumer_iso3c, sum(tonnes) AS total_t,
    sum(if(rl_score IS NULL, 0, tonnes)) AS scored_t,
    sum(rl_score * tonnes) / scored_t AS rl_consumer_score,
    100 * sum(if(status IN ('VU', 'EN', 'CR'), tonnes, 0)) / nullif(scored_t, 0) AS threatened_share
FROM ({RESOLVE_ANNUAL_FLOWS}) LEFT JOIN ({SCORE_STATUS}) ON species = if(resolved, sciname, NULL)
GROUP BY year, consumer_iso3c
"""

RESOLVED_REPORT = build_row_counts_sql(
    league_tables=LEAGUE_TABLES,
    resolved_case_rankings=RESOLVED_CASE_RANKINGS,
    resolved_case_links=RESOLVED_CASE_LINKS,
    retained_exported=RETAINED_EXPORTED,
    risk_comparison=RISK_COMPARISON,
    risk_breakdown=RISK_BREAKDOWN,
    risk_flow_paths=RISK_FLOW_PATHS,
)

RUN_ALL_STAGES = f"""{_RESOLVED}
SELECT 'extract' AS output_name, 1 AS stage, count(*) AS n_rows,
    coalesce(sum(consumption_live_t), 0) AS tonnes
FROM ({EXTRACT_FLOWS})
UNION ALL SELECT 'taxa', 1, count(*), NULL FROM taxa
UNION ALL SELECT 'export_summary', 2, count(*), coalesce(sum(landings_quantity_t), 0)
FROM ({EXPORT_PERIOD_SUMMARY})
UNION ALL SELECT 'resolved', 3, count(*), coalesce(sum(t), 0) FROM resolved
UNION ALL SELECT 'retained_exported', 4, count(*),
    coalesce(sum(exported + retained + unclassified), 0)
FROM ({RETAINED_EXPORTED})
UNION ALL SELECT 'resolved_copy', 4, count(*), coalesce(sum(t), 0) FROM resolved
"""

_CUSTOM_EXTRACT = f"""
FROM flows WHERE {IS_SHARK_FOOD} AND hs_version = CASE
    WHEN year <= 2001 THEN 'HS96' WHEN year <= 2006 THEN 'HS02' WHEN year <= 2011 THEN 'HS07'
    WHEN year <= 2016 THEN 'HS12' WHEN year <= 2023 THEN 'HS17' END
"""

RUN_CUSTOM_STUDY = f"""{split_steps(extract=_CUSTOM_EXTRACT)}
SELECT source AS source_country_iso3c, n_extract_rows,
    export_percent_ave, landings_quantity_t, export_quantity_t, resolved_t
FROM (
    SELECT source, count(*) - count(t) AS n_extract_rows, coalesce(sum(t), 0) AS resolved_t
    FROM (
        SELECT source_country_iso3c AS source, consumption_live_t AS t FROM allocated
        UNION ALL SELECT source_country_iso3c, consumption_live_t FROM latent
        UNION ALL SELECT source_country_iso3c, NULL FROM ({_CUSTOM_EXTRACT}))
    GROUP BY ALL)
LEFT JOIN ({build_period_summary_sql(_CUSTOM_EXTRACT, 2012, 2019)}) s
ON source IS NOT DISTINCT FROM s.source_country_iso3c
"""

_SIDE_FIGURES = """
sum(t * rl_score) FILTER (side = '{0}') / sum(t) FILTER (side = '{0}' AND rl_score >= 0)
    AS rl_{0}_score,
coalesce(sum(t) FILTER (side = '{0}' AND rl_score >= 0), 0) AS {1}_scored_t,
coalesce(sum(t) FILTER (side = '{0}' AND rl_score IS NULL), 0) AS {1}_unscored_t"""

RISK_INDEX_ALL_SPECIES = f"""{_RESOLVED}
SELECT country, {_SIDE_FIGURES.format("producer", "production")},
    {_SIDE_FIGURES.format("consumer", "consumption")}
FROM (
    SELECT 'producer' AS side, source AS country, sciname, t FROM resolved
    UNION ALL SELECT 'consumer', consumer, sciname, t FROM resolved)
LEFT JOIN ({SCORE_STATUS}) ON species = sciname GROUP BY ALL
"""

HIDDEN_THREATENED_TRADE = f"""
SELECT consumer_iso3c, reported_name, taxon_rank, sum(t) AS tonnes,
    coalesce(sum(t) FILTER (threatened), 0) AS threatened_t,
    coalesce(sum(t) FILTER (rl_score IS NULL), 0) AS unscored_t,
    count(*) FILTER (threatened) AS n_threatened,
    first(sciname ORDER BY round(t, 6) DESC, sciname) FILTER (threatened) AS main_species
FROM (
    SELECT consumer_iso3c, reported_name, taxon_rank, sciname, rl_score,
        status IN ('VU', 'EN', 'CR') AS threatened, sum(consumption_live_t) AS t
    FROM ({ALLOCATE_CASCADE}) LEFT JOIN ({SCORE_STATUS}) ON species = sciname
    WHERE taxon_rank <> 'species' AND contains(consumption_source, 'foreign') GROUP BY ALL)
GROUP BY ALL
"""
