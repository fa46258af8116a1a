"""DuckDB reference SQL for the queries in ``streams`` after all input has been processed."""

from tradeflow.plans.charts_sql import strict_sum
from tradeflow.plans.releases_sql import (
    CHECKLIST,
    EXTRACT_FLOWS,
    LATEST_REVISIONS,
    PARSED_LINES,
)
from tradeflow.plans.split_sql import PREPARE_LANDINGS
from tradeflow.plans.trade_sql import FOOD

STREAM_EXTRACT_FLOWS = EXTRACT_FLOWS

STREAM_LATEST_REVISIONS = LATEST_REVISIONS

STREAM_EXPORT_SHARES = f"""
SELECT year, source_country_iso3c, {strict_sum("t")} AS total_t,
    {strict_sum("t", "abroad")} AS foreign_t, 100 * foreign_t / nullif(total_t, 0) AS share
FROM {FOOD} GROUP BY year, source_country_iso3c
"""

STREAM_LEDGER_DRAWDOWN = f"""
SELECT d.*, coalesce(landings, 0) AS landings_t, debit_t - landings_t > 1e-6 AS overdrawn
FROM (
    SELECT source_country_iso3c, sciname, coalesce(sum(t), 0) / 8 AS debit_t FROM {FOOD}
    WHERE year BETWEEN 2012 AND 2019 AND sciname IN (SELECT sciname FROM ({CHECKLIST}))
    GROUP BY ALL) d
LEFT JOIN ({PREPARE_LANDINGS}) l
ON d.source_country_iso3c IS NOT DISTINCT FROM l.source_country_iso3c AND d.sciname = l.sciname
"""

STREAM_CSV_DELIVERIES = f"""
SELECT file_name, count(*) FILTER (verdict = 'accepted') AS n_accepted,
    count(*) FILTER (verdict NOT IN ('accepted', 'skipped')) AS n_rejected,
    count(*) FILTER (verdict = 'skipped') AS n_skipped,
    coalesce(sum(TRY_CAST(f[10] AS DOUBLE)) FILTER (verdict = 'accepted'), 0) AS tonnes
FROM ({PARSED_LINES}) GROUP BY file_name
"""

STREAM_REVISION_ACTIVITY = """
SELECT CAST(timezone('UTC', revised_at) AS DATE) AS revised_day, hs_version,
    count(*) AS n_revisions, count(*) FILTER (change_type = 'delete') AS n_deletes,
    count(*) FILTER (received_at > revised_at + INTERVAL 24 HOURS) AS n_late
FROM (SELECT DISTINCT * FROM flow_revisions) GROUP BY ALL
"""
