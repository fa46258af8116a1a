"""DuckDB reference SQL for the queries in ``landings_drilldowns``."""

from tradeflow.plans.releases_sql import COHORT_PRODUCTION, profile
from tradeflow.plans.species_sql import SCORE_STATUS
from tradeflow.plans.split_sql import ALLOCATE_CASCADE, PREPARE_LANDINGS, SPLIT

PROFILE_LANDINGS = profile("landings")

SAVE_COHORT_PRODUCTION = COHORT_PRODUCTION

COUNTED_LANDINGS = """
SELECT country AS source_country_iso3c, lower(species) AS sciname, landings
FROM landings WHERE landings >= 0.1
"""

LANDINGS_AS_FLOWS = f"""
SELECT source_country_iso3c, CAST(NULL AS VARCHAR) AS exporter_iso3c,
    source_country_iso3c AS consumer_iso3c, 'domestic' AS consumption_source, sciname,
    landings AS consumption_live_t, 'added from latent landings' AS data_source
FROM ({PREPARE_LANDINGS})
"""

CATCH_RECORDS = f"""
SELECT *, 'production' AS origin FROM ({COHORT_PRODUCTION})
UNION ALL SELECT source_country_iso3c, sciname, NULL, NULL, NULL, landings, 'landings'
FROM ({COUNTED_LANDINGS})
"""

LANDINGS_SPELLINGS = """
SELECT lower(species) AS sciname, count(*) AS n_lines, count(DISTINCT species) AS n_spellings
FROM landings GROUP BY ALL
"""

GENUS_COMPOSITION = f"""
SELECT source_country_iso3c, genus, sciname, landings,
    100 * landings / sum(landings) OVER (PARTITION BY source_country_iso3c, genus) AS share
FROM ({PREPARE_LANDINGS}) WHERE genus IS NOT NULL
"""

LANDINGS_WITH_STATUS = f"""
SELECT * EXCLUDE species FROM ({COUNTED_LANDINGS}) LEFT JOIN ({SCORE_STATUS}) ON species = sciname
"""

LANDINGS_BY_STATUS = f"""
SELECT status, sum(landings) AS tonnes,
    list_position(['CR', 'EN', 'VU', 'NT', 'LC'], status) AS status_order
FROM ({LANDINGS_WITH_STATUS}) GROUP BY status
"""

LANDINGS_RISK_INDEX = f"""
SELECT source_country_iso3c, sum(rl_score * landings) / sum(landings) AS score,
    sum(landings) AS tonnes
FROM ({LANDINGS_WITH_STATUS}) WHERE rl_score IS NOT NULL GROUP BY ALL
"""

SPECIES_LEVEL_FLOWS = f"{SPLIT} FROM mean_flows SEMI JOIN checklist USING (sciname)"

COARSE_FLOWS = f"{SPLIT} FROM mean_flows ANTI JOIN checklist USING (sciname)"

FLOWS_WITH_LANDINGS = f"""{SPLIT}
SELECT *, (SELECT sum(balance) FROM ledger_opening
    WHERE source IS NOT DISTINCT FROM source_country_iso3c) AS landings_total
FROM mean_flows
"""

GENUS_CANDIDATES = f"""{SPLIT}
SELECT f.*, c.sciname AS candidate FROM mean_flows f JOIN checklist c ON c.genus = f.sciname
"""

GENUS_ALLOCATION = f"{ALLOCATE_CASCADE} WHERE taxon_rank = 'genus'"

SPECIES_DEBITS = f"""{SPLIT}
SELECT o.source AS source_country_iso3c, o.sciname, o.balance AS opening_t,
    (SELECT coalesce(sum(consumption_live_t), 0) FROM pieces_species p
        WHERE source_country_iso3c IS NOT DISTINCT FROM o.source AND p.sciname = o.sciname)
        AS debit_t,
    s.balance AS balance_t
FROM ledger_opening o JOIN ledger_species s
ON o.source IS NOT DISTINCT FROM s.source AND o.sciname IS NOT DISTINCT FROM s.sciname
"""

TRADED_AND_LANDED = f"""{SPLIT}
FROM (SELECT sciname, sum(consumption_live_t) AS flow_t FROM mean_flows GROUP BY ALL)
FULL JOIN (SELECT sciname, sum(balance) AS landings_t FROM ledger_opening GROUP BY ALL)
USING (sciname)
"""

TRADE_OF_LANDED_SPECIES = f"""
SELECT sciname, coalesce(flow_t, 0) AS flow_t, landings_t
FROM ({TRADED_AND_LANDED}) WHERE landings_t IS NOT NULL
"""

SPECIES_REPORTING_GAP = f"""
SELECT *, abs(landings_t - flow_t) AS gap_t, 100 * flow_t / landings_t AS named_share
FROM ({TRADE_OF_LANDED_SPECIES})
"""
