"""DuckDB reference SQL for the queries in ``flow_drilldowns``."""

from tradeflow.plans.charts_sql import (
    faceted_series,
    paths,
    ranking,
    series,
    strict_sum,
)
from tradeflow.plans.releases_sql import (
    COLLAPSED_CHANNEL,
    EXTRACT_FLOWS,
    FLOW_COLUMNS,
    IN_SERIES,
    SKATE_NAMES,
    TAXON_COHORTS,
)
from tradeflow.plans.split_sql import ROUTE
from tradeflow.plans.trade_sql import (
    CASES,
    EXPORT_SHARE_RANKING,
    FOCAL,
    FOOD,
    PASSED_ON,
)

_TONNES = "coalesce(sum(t), 0)"

RELEASE_FLOWS = f"SELECT {FLOW_COLUMNS} FROM flows"

SPLICED_FLOWS = f"{RELEASE_FLOWS} WHERE {IN_SERIES}"

SAVE_EXTRACT_BY_YEAR = EXTRACT_FLOWS

RETURNING_FLOWS = f"""{EXTRACT_FLOWS} AND consumer_iso3c = source_country_iso3c
    AND exporter_iso3c <> source_country_iso3c AND consumption_live_t > 0"""

FOCAL_COUNTRY_FLOWS = f"""{EXTRACT_FLOWS}
    AND source_country_iso3c IN {FOCAL} AND year BETWEEN 2013 AND 2023"""

UNWEIGHED_FLOWS = f"""{EXTRACT_FLOWS}
    AND consumption_live_t IS NULL AND source_country_iso3c IS NOT NULL"""

TOPE_FLOWS = f"{EXTRACT_FLOWS} AND contains(sciname, 'galeorhinus')"

SKATE_FLOWS = f"{EXTRACT_FLOWS} AND sciname_hs_modified IN ({SKATE_NAMES})"

NAMES_IN_USE = f"""
SELECT sciname FROM {FOOD} UNION SELECT 'elasmobranchii' UNION SELECT 'carcharhinus falciformis'
"""

EXTRACT_TOTALS = f"""
SELECT count(*) AS n_rows, {_TONNES} AS tonnes, coalesce(sum(t) FILTER (abroad), 0) AS foreign_t
FROM {FOOD}
"""

ROUTE_TOTALS = f"SELECT {ROUTE}, {strict_sum('t')} AS tonnes FROM {FOOD} GROUP BY ALL"

CORRIDOR_TOTALS = f"""
SELECT ifnull(source, '?') || ' > ' || ifnull(exporter, '?') || ' > ' || ifnull(consumer, '?')
    AS corridor, {_TONNES} AS tonnes
FROM {PASSED_ON} GROUP BY ALL
"""

COHORT_TOTALS = f"""
SELECT cohort, count(DISTINCT c.sciname) AS n_names, {_TONNES} AS tonnes
FROM {FOOD} f JOIN ({TAXON_COHORTS}) c
ON c.sciname = if(cohort = 'skates', sciname_hs_modified, f.sciname) GROUP BY ALL
"""

FOLDED_NAME_TOTALS = f"""
SELECT if(sciname IN ('myliobatiformes', 'rhinopristiformes', 'torpediniformes'),
    'rajiformes', sciname) AS sciname, {_TONNES} AS tonnes
FROM {FOOD} GROUP BY 1
"""

HOME_AND_ABROAD = f"""
SELECT year, {COLLAPSED_CHANNEL} AS consumption_source, {_TONNES} AS tonnes
FROM {FOOD} GROUP BY 1, 2
"""

CATCH_BY_FATE = f"""
SELECT source_country_iso3c,
    CASE WHEN abroad THEN 'exported' WHEN channel = 'domestic' THEN 'retained' END AS fate,
    {_TONNES} AS tonnes
FROM {FOOD} GROUP BY ALL
"""

_PIVOT_SUM_TEMPLATE = "if(count(*) FILTER ({0}) = 0, 0, sum(t) FILTER ({0}))"
_IS_IRREGULAR = (
    "coalesce(channel, '') NOT IN ('domestic', 'foreign step 1', 'foreign step 2')"
)

CONSUMPTION_BY_CHANNEL = f"""
SELECT consumer_iso3c, {_PIVOT_SUM_TEMPLATE.format("channel = 'domestic'")} AS domestic_t,
    {_PIVOT_SUM_TEMPLATE.format("channel = 'foreign step 1'")} AS direct_t,
    {_PIVOT_SUM_TEMPLATE.format("channel = 'foreign step 2'")} AS indirect_t,
    {_PIVOT_SUM_TEMPLATE.format(_IS_IRREGULAR)} AS unclassified
FROM {FOOD} GROUP BY ALL
"""

MEAN_CONSUMPTION = f"""
SELECT consumer_iso3c, {_TONNES} / 11 AS tonnes FROM {FOOD}
WHERE year BETWEEN 2013 AND 2023 GROUP BY ALL
"""

MAJOR_NAMES = f"SELECT sciname, {_TONNES} AS tonnes FROM {FOOD} GROUP BY ALL HAVING sum(t) >= 1000"

CATCH_BESIDE_MEAN = f"""
SELECT *, sum(tonnes) OVER (PARTITION BY source_country_iso3c) / 28 AS mean_t FROM (
    SELECT source_country_iso3c, year, {_TONNES} AS tonnes FROM {FOOD}
    WHERE year BETWEEN 1996 AND 2023 GROUP BY ALL)
"""

NAMED_PRODUCERS = f"""
SELECT source_country_iso3c, {_TONNES} AS tonnes, country_name
FROM {FOOD} LEFT JOIN countries ON iso3c = source GROUP BY ALL
"""

EXPORT_SHARE_ORDER = f"""
SELECT DISTINCT country_name, share_ave, position FROM ({EXPORT_SHARE_RANKING})
"""

TOP_NAMES = f"""
SELECT label AS sciname, tonnes, position
FROM ({ranking(f"SELECT 1, sciname, 1, t FROM {FOOD}", 20)})
"""

_BY_CHANNEL = (
    "label AS consumer_iso3c, segment AS consumption_source, tonnes, total_t, position"
)

TOP_CONSUMERS = f"""
SELECT {_BY_CHANNEL} FROM ({ranking(f"SELECT 1, consumer, channel, t FROM {FOOD}", 15)})
"""

CASE_STUDY_CONSUMERS = f"""
SELECT chart AS cohort, {_BY_CHANNEL}
FROM ({ranking(f"SELECT cohort, consumer, channel, t FROM {CASES}", 20)})
"""

YEARLY_INTERMEDIARIES = f"""
SELECT chart AS year, label AS exporter_iso3c, tonnes, position
FROM ({ranking(f"SELECT year, exporter, 1, t FROM {PASSED_ON}", 10)})
"""

NAME_SERIES = f"""
SELECT year, label, tonnes FROM ({series(f"SELECT 1, 0.03, year, sciname, t FROM {FOOD}")})
"""

IMPORTED_NAME_SERIES = f"""
SELECT chart AS consumer_iso3c, year, label, tonnes
FROM ({series(f"SELECT consumer, 0.03, year, sciname, t FROM {FOOD} WHERE abroad", "false")})
"""

PRODUCER_PANELS = f"""
SELECT facet AS source_country_iso3c, year, label, tonnes
FROM ({faceted_series(f"SELECT source, year, consumer, t FROM {FOOD}", 5)})
"""

REEXPORT_PATHS = f"""
SELECT origin AS source_country_iso3c, producer AS exporter_iso3c, consumer AS consumer_iso3c,
    tonnes
FROM ({paths(f"SELECT 1, source, exporter, consumer, t FROM {PASSED_ON}")})
"""
