"""DuckDB reference SQL for the queries in ``trade``."""

from tradeflow.plans.charts_sql import (
    faceted_series,
    paths,
    ranking,
    series,
    strict_sum,
)
from tradeflow.plans.releases_sql import (
    CASE_STUDY_FLOWS,
    COLLAPSED_CHANNEL,
    EXTRACT_FLOWS,
)

SHORT_NAMES = """source_country_iso3c AS source, exporter_iso3c AS exporter,
    consumer_iso3c AS consumer, consumption_source AS channel, consumption_live_t AS t,
    contains(consumption_source, 'foreign') AS abroad"""
FOOD = f"(SELECT *, {SHORT_NAMES} FROM ({EXTRACT_FLOWS}))"
CASES = f"(SELECT *, {SHORT_NAMES} FROM ({CASE_STUDY_FLOWS}))"
FOCAL = "('ECU', 'BRA', 'SYC', 'ESP', 'ARG', 'IDN', 'KOR', 'CHN', 'IND', 'TWN')"


def _build_channel_shares_sql(keys: str, relation: str = FOOD) -> str:
    return f"""
SELECT {keys}, channel AS consumption_source, t AS consumption_live_t,
    CASE WHEN count(t) OVER w = count(*) OVER w THEN 100 * t / nullif(sum(t) OVER w, 0) END AS share
FROM (
    SELECT {keys}, {COLLAPSED_CHANNEL} AS channel, {strict_sum("t")} AS t FROM {relation} GROUP BY ALL)
WINDOW w AS (PARTITION BY {keys})"""


EXPORT_SHARE_BY_COUNTRY = _build_channel_shares_sql("year, source_country_iso3c")

EXPORT_SHARE_BY_TAXON = _build_channel_shares_sql("year, source_country_iso3c, sciname")

EXPORT_SHARE_RANKING = f"""
WITH points AS (
    SELECT year, source_country_iso3c, country_name, consumption_live_t, share
    FROM ({EXPORT_SHARE_BY_COUNTRY}) JOIN countries ON iso3c = source_country_iso3c
    WHERE consumption_source = 'foreign'),
means AS (SELECT country_name, {strict_sum("share")} / 28 AS share_ave FROM points GROUP BY ALL)
SELECT * FROM points JOIN (
    SELECT *, CAST(row_number() OVER (ORDER BY round(share_ave, 6) NULLS LAST, country_name)
        AS INTEGER) AS position
    FROM means) USING (country_name)
"""

EXPORT_SHARE_TRENDS = f"""
SELECT 'focal' AS chart, year, source_country_iso3c, NULL AS sciname, consumption_live_t, share
FROM ({EXPORT_SHARE_BY_COUNTRY})
WHERE consumption_source = 'foreign' AND source_country_iso3c IN {FOCAL}
UNION ALL SELECT 'tope', year, source_country_iso3c, sciname, consumption_live_t, share
FROM ({EXPORT_SHARE_BY_TAXON})
WHERE consumption_source = 'foreign' AND contains(sciname, 'galeorhinus')
"""

EXPORT_SHARE_SLOPES = f"""
SELECT source_country_iso3c, sciname, CAST(count(*) AS INTEGER) AS n_years,
    avg(share) AS mean_share,
    if(abs(regr_slope(share, year)) < 1e-6, 0, regr_slope(share, year)) AS slope
FROM (
    SELECT source_country_iso3c, sciname, year, 100 * sum(if(abroad, t, 0)) / sum(t) AS share
    FROM {FOOD} WHERE t > 0 GROUP BY ALL)
GROUP BY ALL HAVING count(*) >= 5
"""

EXPORT_LANDINGS_PANEL = f"""
SELECT year, source_country_iso3c,
    100 * {strict_sum("t", "abroad")} / nullif({strict_sum("t")}, 0) AS share,
    {strict_sum("t")} AS landings_quantity_t, {strict_sum("t", "abroad")} AS export_quantity_t
FROM {FOOD} GROUP BY ALL HAVING bool_or(abroad)
"""


def build_period_summary_sql(extract: str, start_year: int, end_year: int) -> str:
    """Build SQL for each exporter's annual means from ``start_year`` to ``end_year`` inclusive."""
    n_years = end_year - start_year + 1
    return f"""
WITH period AS (SELECT *, {SHORT_NAMES} FROM ({extract}) WHERE year BETWEEN {start_year} AND {end_year}),
shares AS (
    SELECT source_country_iso3c, {strict_sum("share")} / {n_years} AS export_percent_ave
    FROM ({_build_channel_shares_sql("year, source_country_iso3c", "period")})
    WHERE consumption_source = 'foreign' GROUP BY ALL),
quantities AS (
    SELECT source, {strict_sum("t")} / {n_years} AS landings_quantity_t,
        {strict_sum("t", "abroad")} / {n_years} AS export_quantity_t
    FROM period GROUP BY ALL)
SELECT shares.*, landings_quantity_t, export_quantity_t
FROM shares JOIN quantities ON source IS NOT DISTINCT FROM source_country_iso3c
"""


EXPORT_PERIOD_SUMMARY = build_period_summary_sql(EXTRACT_FLOWS, 2013, 2023)

EXPORT_TOTALS_CHECK = f"""
SELECT count(*) AS n_sources, count(*) - count(s.landings_quantity_t) AS n_incomplete,
    coalesce(sum(s.landings_quantity_t), 0) AS landings_quantity_t,
    coalesce(sum(s.export_quantity_t) FILTER (s.landings_quantity_t IS NOT NULL), 0)
        AS export_quantity_t
FROM ({EXPORT_PERIOD_SUMMARY}) s
"""

COUNTRY_SUPPLY_BALANCE = f"""
WITH food AS {FOOD},
roles(year, country, retained, exported, imported, reexported) AS (
    SELECT year, source, t, 0, 0, 0 FROM food WHERE channel = 'domestic'
    UNION ALL SELECT year, source, 0, t, 0, 0 FROM food WHERE abroad
    UNION ALL SELECT year, consumer, 0, 0, t, 0 FROM food WHERE abroad
    UNION ALL SELECT year, exporter, 0, 0, 0, t FROM food WHERE channel = 'foreign step 2')
SELECT year, country, coalesce(sum(retained), 0) AS retained_t,
    coalesce(sum(exported), 0) AS exported_t, coalesce(sum(imported), 0) AS imported_t,
    coalesce(sum(reexported), 0) AS reexported_t,
    100 * imported_t / nullif(retained_t + imported_t, 0) AS import_share
FROM roles GROUP BY year, country
"""

CHANNEL_SERIES = f"""
SELECT year, label, tonnes FROM ({series(f"SELECT 1, 0.05, year, channel, t FROM {FOOD}")})
"""

PASSED_ON = f"{FOOD} WHERE channel = 'foreign step 2'"

INTERMEDIARY_SERIES = f"""
SELECT year, label, tonnes FROM ({series(f"SELECT 1, 0.05, year, exporter, t FROM {PASSED_ON}")})
"""

INTERMEDIARY_RANKING = f"""
SELECT label AS exporter_iso3c, tonnes, position
FROM ({ranking(f"SELECT 1, exporter, 1, t FROM {PASSED_ON} AND year = 2023", 10)})
"""

TOPE_PARTNER_SERIES = series(
    f"""
    WITH tope AS (FROM {FOOD} WHERE contains(sciname, 'galeorhinus'))
    SELECT 'exports', 0.05, year, consumer, t FROM tope
    WHERE abroad AND source IN ('ARG', 'NZL', 'ZAF')
    UNION ALL SELECT 'to_aus', 0.03, year, source, t FROM tope WHERE consumer = 'AUS'
    UNION ALL SELECT 'from_arg', 0.01, year, consumer, t FROM tope WHERE source = 'ARG'
    """,
    stacked="chart <> 'exports'",
)

_COHORTS = f"""WITH cases AS {CASES}, skates AS (FROM cases WHERE cohort = 'skates'),
    chips AS (FROM cases WHERE cohort = 'fish_and_chips'),
    silky AS (FROM cases WHERE cohort = 'silky')"""

MARKET_PARTNER_SERIES = series(f"""
{_COHORTS}
SELECT 'skates_from_arg', 0.03, year, consumer, t FROM skates WHERE source = 'ARG'
UNION ALL SELECT 'skates_from_kor', 0.03, year, consumer, t FROM skates WHERE source = 'KOR'
UNION ALL SELECT 'skates_to_kor', 0.03, year, source, t FROM skates
WHERE abroad AND consumer = 'KOR'
UNION ALL SELECT 'all_to_kor', 0.03, year, source, t FROM {FOOD} WHERE abroad AND consumer = 'KOR'
UNION ALL SELECT 'chips_to_gbr', 0.05, year, source, t FROM chips WHERE consumer = 'GBR'
UNION ALL SELECT 'chips_taxa_to_gbr', 0.03, year, sciname, t FROM chips
WHERE abroad AND consumer = 'GBR'
""")

CASE_STUDY_SERIES = series(f"""
{_COHORTS}
SELECT 'skates_consumers', 0.05, year, consumer, t FROM skates
UNION ALL SELECT 'skates_importers', 0.05, year, consumer, t FROM skates WHERE channel = 'foreign'
UNION ALL SELECT 'chips_producers', 0.05, year, source, t FROM chips
UNION ALL SELECT 'chips_consumers', 0.05, year, consumer, t FROM chips
UNION ALL SELECT 'silky_producers', 0.03, year, source, t FROM silky
UNION ALL SELECT 'silky_consumers', 0.03, year, consumer, t FROM silky
""")

_BOTH_DIRECTIONS = f"""
SELECT ['destinations', source], 0.03, year, consumer, t FROM {FOOD} WHERE abroad
UNION ALL SELECT ['origins', consumer], 0.03, year, source, t FROM {FOOD} WHERE abroad"""

ALL_PARTNER_SERIES = f"""
SELECT chart[1] AS direction, chart[2] AS country, year, label AS partner, tonnes
FROM ({series(_BOTH_DIRECTIONS, stacked="false")})
"""

_SKATE_CONSUMERS = (
    f"SELECT channel, year, consumer, t FROM {CASES} WHERE cohort = 'skates'"
)

SKATE_SERIES_BY_CHANNEL = f"""
SELECT facet AS consumption_source, year, label, tonnes FROM ({faceted_series(_SKATE_CONSUMERS, 3)})
"""

_RECENT_TRADE = f"""
SELECT cohort, sciname_hs_modified, source, consumer, t FROM {CASES}
WHERE abroad AND year BETWEEN 2017 AND 2023 AND NOT (cohort = 'skates' AND sciname = 'rajiformes')
"""

CASE_STUDY_PATHS = f"""
SELECT chart AS cohort, origin AS taxon, producer, consumer, tonnes FROM ({paths(_RECENT_TRADE)})
"""

_EATEN_PER_PERSON = f"""
SELECT cohort, consumer, channel, consumption_percap_live_kg FROM {CASES}
WHERE year = 2023 AND cohort <> 'skates'"""

PER_CAPITA_RANKING = f"""
SELECT chart AS cohort, label AS consumer_iso3c, segment AS consumption_source, tonnes AS kg,
    total_t AS total_kg, position
FROM ({ranking(_EATEN_PER_PERSON, 10)})
"""


def build_row_counts_sql(**tables: str) -> str:
    """Build SQL returning ``table_name, n_rows`` for each named query."""
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({query})"
        for name, query in tables.items()
    )


TRADE_REPORT = build_row_counts_sql(
    export_share_ranking=EXPORT_SHARE_RANKING,
    export_share_trends=EXPORT_SHARE_TRENDS,
    channel_series=CHANNEL_SERIES,
    intermediary_series=INTERMEDIARY_SERIES,
    intermediary_ranking=INTERMEDIARY_RANKING,
    tope_partner_series=TOPE_PARTNER_SERIES,
    export_period_summary=EXPORT_PERIOD_SUMMARY,
    export_totals_check=EXPORT_TOTALS_CHECK,
    skate_series_by_channel=SKATE_SERIES_BY_CHANNEL,
    case_study_series=CASE_STUDY_SERIES,
    case_study_paths=CASE_STUDY_PATHS,
    market_partner_series=MARKET_PARTNER_SERIES,
    per_capita_ranking=PER_CAPITA_RANKING,
    country_profile=f"FROM ({EXPORT_LANDINGS_PANEL}) WHERE source_country_iso3c IN {FOCAL}",
)

_FROM_FOCAL = ", ".join(
    strict_sum("t", f"source = '{code}'") + f" AS from_{code.lower()}"
    for code in FOCAL.split("'")[1::2]
)

ORIGIN_MATRIX = f"""
SELECT year, consumer_iso3c, {_FROM_FOCAL},
    {strict_sum("t", f"coalesce(source, '') NOT IN {FOCAL}")} AS unlisted
FROM {FOOD} GROUP BY ALL
"""

SUPPLY_TURNOVER = f"""
WITH shares AS (
    SELECT *, t / sum(t) OVER (PARTITION BY mix, consumer, year) AS share
    FROM (
        SELECT 'producers' AS mix, consumer, year, source AS label, sum(t) AS t
        FROM {FOOD} WHERE t > 0 GROUP BY ALL
        UNION ALL SELECT 'taxa', consumer, year, sciname, sum(t)
        FROM {FOOD} WHERE t > 0 GROUP BY ALL)),
both_years AS (
    SELECT mix, consumer, year, label, sum(t) AS t, sum(share) AS share, sum(before) AS before
    FROM (
        FROM shares UNION ALL BY NAME
        SELECT mix, consumer, year + 1 AS year, label, share AS before FROM shares)
    GROUP BY ALL),
markets AS (
    SELECT mix, consumer AS consumer_iso3c, year, sum(t) AS tonnes, count(t) AS n_labels,
        sum(share * share) AS concentration,
        if(count(before) > 0, sum(abs(coalesce(share, 0) - coalesce(before, 0))) / 2, NULL)
            AS turnover
    FROM both_years GROUP BY ALL HAVING count(t) > 0)
SELECT * REPLACE (if(turnover < 1e-6, 0, turnover) AS turnover) FROM markets
"""

ROUTE_SPELLS = f"""
WITH years AS (
    SELECT *, year - lag(year) OVER (PARTITION BY source, consumer, sciname ORDER BY year) AS step
    FROM (
        SELECT source, consumer, sciname, year, sum(t) AS t FROM {FOOD}
        WHERE t > 0 AND abroad AND source IS NOT NULL AND consumer IS NOT NULL GROUP BY ALL)),
spells AS (
    SELECT *, max(if(step = 1, NULL, year))
        OVER (PARTITION BY source, consumer, sciname ORDER BY year) AS first_year
    FROM years)
SELECT source AS source_country_iso3c, consumer AS consumer_iso3c, sciname, first_year,
    max(year) AS last_year, sum(t) AS tonnes, max(step - 1) FILTER (step > 1) AS gap_years,
    first_year IN (2004, 2010, 2013, 2021) AS starts_at_splice
FROM spells GROUP BY ALL
"""
