"""DuckDB SQL equivalents of the queries in ``releases``."""

LABELS = """year, hs_version, end_use, source_country_iso3c, exporter_iso3c, consumer_iso3c,
    consumption_source, sciname, sciname_hs_modified"""
FLOW_COLUMNS = f"{LABELS}, consumption_live_t, consumption_percap_live_kg"

IN_FOUR_EDITIONS = """(hs_version = 'HS96' AND year <= 2003
    OR hs_version = 'HS02' AND year BETWEEN 2004 AND 2009
    OR hs_version = 'HS07' AND year BETWEEN 2010 AND 2012
    OR hs_version = 'HS12' AND year BETWEEN 2013 AND 2020)"""
IN_SERIES = (
    f"({IN_FOUR_EDITIONS} OR hs_version = 'HS17' AND year BETWEEN 2021 AND 2023)"
)
IS_SHARK_OR_RAY = """(sciname = 'elasmobranchii'
    OR sciname IN (SELECT sciname FROM taxa WHERE superclass = 'chondrichthyes'))"""
IS_SHARK_FOOD = f"end_use = 'direct human consumption' AND {IS_SHARK_OR_RAY}"

SKATE_NAMES = "SELECT sciname FROM taxa WHERE contains(common_name, 'skate')"
FISH_AND_CHIPS_NAMES = """SELECT sciname FROM taxa
    WHERE genus IN ('galeorhinus', 'squalus', 'scyliorhinus', 'mustelus')"""

EXTRACT_FLOWS = (
    f"SELECT {FLOW_COLUMNS} FROM flows WHERE {IS_SHARK_FOOD} AND {IN_SERIES}"
)

SAVE_SPLICED_SERIES = f"SELECT {FLOW_COLUMNS} FROM flows WHERE {IN_FOUR_EDITIONS}"

COHORT_PRODUCTION = f"SELECT * FROM production WHERE {IS_SHARK_OR_RAY}"

CHECKLIST = """
SELECT DISTINCT ON (sciname) * FROM (
    SELECT lower(species_binomial) AS sciname, lower(genus) AS genus, lower(family) AS family,
        CASE WHEN lower(taxon_order) IN ('myliobatiformes', 'rhinopristiformes', 'torpediniformes')
            THEN 'rajiformes' ELSE lower(taxon_order) END AS taxon_order,
        lower(superorder) AS superorder, lower(taxon_class) AS taxon_class
    FROM taxonomy WHERE species_binomial IS NOT NULL)
ORDER BY sciname, genus, family, taxon_order, superorder, taxon_class
"""

TAXON_COHORTS = f"""
SELECT * FROM (
    SELECT 'sharks_and_rays' AS cohort, sciname FROM taxa WHERE superclass = 'chondrichthyes'
    UNION SELECT 'sharks_and_rays', 'elasmobranchii'
    UNION SELECT 'skates_by_order', sciname FROM taxa WHERE taxon_order = 'rajiformes'
    UNION SELECT 'skates', sciname FROM ({SKATE_NAMES})
    UNION SELECT 'skates_resolved', sciname FROM ({CHECKLIST}) WHERE taxon_order = 'rajiformes'
    UNION SELECT 'fish_and_chips', sciname FROM ({FISH_AND_CHIPS_NAMES})
    UNION SELECT 'silky', 'carcharhinus falciformis')
WHERE sciname IS NOT NULL
"""

COLLAPSED_CHANNEL = (
    "if(contains(consumption_source, 'foreign'), 'foreign', consumption_source)"
)

CASE_STUDY_FLOWS = f"""
WITH food AS ({EXTRACT_FLOWS})
SELECT 'skates' AS cohort, * REPLACE ({COLLAPSED_CHANNEL} AS consumption_source)
FROM food WHERE sciname_hs_modified IN ({SKATE_NAMES})
UNION ALL SELECT 'fish_and_chips', * FROM food WHERE sciname IN ({FISH_AND_CHIPS_NAMES})
UNION ALL SELECT 'silky', * FROM food WHERE sciname = 'carcharhinus falciformis'
"""

SPLICE_COVERAGE = f"""
WITH editions AS (
    SELECT year, hs_version, count(*) AS n_rows, coalesce(sum(consumption_live_t), 0) AS tonnes,
        coalesce({IN_SERIES}, false) AS in_series
    FROM flows WHERE {IS_SHARK_FOOD} GROUP BY year, hs_version)
SELECT e.*, e.tonnes / nullif(kept.tonnes, 0) AS ratio_to_series
FROM editions e LEFT JOIN editions kept ON kept.year = e.year AND kept.in_series
"""

PRODUCTION_RECONCILIATION = f"""
WITH p AS (
    SELECT country_iso3c AS country, year, coalesce(sum(live_weight_t), 0) AS production_t
    FROM ({COHORT_PRODUCTION}) WHERE year BETWEEN 1996 AND 2023 GROUP BY ALL),
f AS (
    SELECT source_country_iso3c AS country, year, coalesce(sum(consumption_live_t), 0) AS flow_t
    FROM ({EXTRACT_FLOWS}) WHERE year BETWEEN 1996 AND 2023 GROUP BY ALL)
SELECT coalesce(p.country, f.country) AS country, coalesce(p.year, f.year) AS year,
    production_t, flow_t, 100 * flow_t / nullif(production_t, 0) AS traced_share
FROM p FULL JOIN f ON p.country IS NOT DISTINCT FROM f.country AND p.year = f.year
"""


def profile(table: str) -> str:
    """Build SQL that returns the data type, row count and null count of each column in a table."""
    return f"""
WITH described AS (
    SELECT column_name, CAST(row_number() OVER () AS INTEGER) AS column_no,
        CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE {table})),
filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM {table})
    ON COLUMNS(*) INTO NAME column_name VALUE n_filled)
SELECT described.*, (SELECT count(*) FROM {table}) AS n_rows,
    (SELECT count(*) FROM {table}) - n_filled AS n_null
FROM described JOIN filled USING (column_name)"""


PROFILE_FLOWS = profile("flows")

VALIDATE_FLOWS = f"""
WITH codes AS (SELECT iso3c FROM countries UNION SELECT 'unknown'),
checked AS (
    SELECT consumption_live_t,
        year IS NULL OR hs_version IS NULL OR end_use IS NULL OR source_country_iso3c IS NULL
            OR consumer_iso3c IS NULL OR sciname IS NULL AS missing_label,
        year NOT BETWEEN 1996 AND 2023 AS year_range,
        coalesce(consumption_source, '') NOT IN ('domestic', 'foreign step 1', 'foreign step 2')
            AS channel,
        contains(consumption_source, 'foreign') AND exporter_iso3c IS NULL AS exporter,
        source_country_iso3c NOT IN (FROM codes) OR exporter_iso3c NOT IN (FROM codes)
            OR consumer_iso3c NOT IN (FROM codes) AS country,
        sciname IS NOT NULL AND sciname NOT IN (SELECT sciname FROM taxa WHERE sciname IS NOT NULL)
            AS taxon,
        consumption_live_t IS NULL OR consumption_live_t < 0 AS tonnes,
        row_number() OVER (PARTITION BY {FLOW_COLUMNS}) > 1 AS repeat
    FROM flows),
verdicts AS (
    UNPIVOT checked ON COLUMNS(* EXCLUDE consumption_live_t) INTO NAME rule_name VALUE broken),
rules AS (
    SELECT unnest(['missing_label', 'year_range', 'channel', 'exporter', 'country', 'taxon',
        'tonnes', 'repeat']) AS rule_name)
SELECT rule_name, count(*) FILTER (broken) AS n_rows,
    coalesce(sum(consumption_live_t) FILTER (broken), 0) AS tonnes
FROM rules LEFT JOIN verdicts USING (rule_name) GROUP BY rule_name
"""

REPEATED_REFERENCE_KEYS = """
SELECT table_name, sciname, count(*) AS n_rows, count(DISTINCT used) > 1 AS conflicting FROM (
    SELECT 'taxa' AS table_name, sciname, [common_name, genus, taxon_order, superclass] AS used
    FROM taxa
    UNION ALL SELECT 'taxonomy', lower(species_binomial),
        [lower(genus), lower(family), lower(taxon_order), lower(superorder), lower(taxon_class)]
    FROM taxonomy
    UNION ALL SELECT 'risk_status', lower(species), [status] FROM risk_status)
WHERE sciname IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

TAXA_CSV_ROUND_TRIP = "SELECT nullif(COLUMNS(*), 'NA') FROM taxa"

APPROX_HEAVY_ROUTES = """
SELECT hs_version, source_country_iso3c, consumer_iso3c, sciname, sum(consumption_live_t) AS tonnes
FROM flows
WHERE consumption_live_t > 0 AND hs_version IS NOT NULL AND contains(consumption_source, 'foreign')
GROUP BY 1, 2, 3, 4 QUALIFY tonnes >= 0.001 * sum(tonnes) OVER (PARTITION BY hs_version)
"""

# Split fields on unquoted commas, i.e. those preceded by an even number of quotes.
PARSED_LINES = r"""
WITH cut AS (
    SELECT *, string_split(array_to_string(list_transform(string_split(line_text, '"'),
        lambda piece, i: if(i % 2 = 1, replace(piece, ',', chr(10)), piece)), '"'), chr(10)) AS raw
    FROM flow_csv_lines),
unquoted AS (
    SELECT *, list_transform(raw, lambda field: nullif(nullif(
        if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field),
        ''), 'NA')) AS f
    FROM cut)
SELECT line_id, file_name, line_no, line_text, f, CASE
    WHEN line_text = '' OR f[1] = 'year' THEN 'skipped'
    WHEN len(f) <> 11 OR NOT list_bool_and(list_transform(raw, lambda field:
        regexp_full_match(field, '"([^"]|"")*"|([^"]([^"]|"[^,"]*")*)?'))) THEN 'field_count'
    WHEN NOT regexp_full_match(f[1], '\d{1,4}') THEN 'year'
    WHEN NOT regexp_full_match(f[10], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        OR NOT regexp_full_match(f[11], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'quantity'
    ELSE 'accepted' END AS verdict
FROM unquoted
"""

LOAD_FLOW_CSV = f"""
SELECT line_id, file_name, TRY_CAST(f[1] AS INTEGER) AS year, f[2] AS hs_version, f[3] AS end_use,
    f[4] AS source_country_iso3c, f[5] AS exporter_iso3c, f[6] AS consumer_iso3c,
    f[7] AS consumption_source, f[8] AS sciname, f[9] AS sciname_hs_modified,
    TRY_CAST(f[10] AS DOUBLE) AS consumption_live_t,
    TRY_CAST(f[11] AS DOUBLE) AS consumption_percap_live_kg
FROM ({PARSED_LINES}) WHERE verdict = 'accepted'
"""

REJECTED_CSV_LINES = f"""
SELECT line_id, file_name, line_no, line_text, verdict AS reason
FROM ({PARSED_LINES}) WHERE verdict NOT IN ('accepted', 'skipped')
"""

LATEST_REVISIONS = f"""
SELECT {LABELS}, revision_id, CAST(timezone('UTC', revised_at) AS TIMESTAMP) AS revised_at,
    change_type, consumption_live_t, consumption_percap_live_kg
FROM flow_revisions r
QUALIFY row_number() OVER (PARTITION BY {LABELS} ORDER BY r.revised_at DESC, revision_id DESC) = 1
"""

_FLOW_JOIN_CONDITION = " AND ".join(
    f"f.{label} IS NOT DISTINCT FROM w.{label}"
    for label in map(str.strip, LABELS.split(","))
)

MERGE_FLOW_REVISIONS = f"""
WITH w AS ({LATEST_REVISIONS})
SELECT f.* FROM flows f ANTI JOIN w ON {_FLOW_JOIN_CONDITION}
UNION ALL SELECT {FLOW_COLUMNS} FROM w WHERE change_type <> 'delete'
"""

RELEASE_CHANGES = f"""
WITH w AS (SELECT * FROM ({LATEST_REVISIONS}) WHERE {IS_SHARK_FOOD} AND {IN_SERIES}),
f AS (SELECT {LABELS}, count(*) AS n, sum(consumption_live_t) AS t FROM flows GROUP BY ALL)
SELECT w.year, w.source_country_iso3c,
    count(*) FILTER (n IS NULL AND change_type <> 'delete') AS n_added,
    count(*) FILTER (n > 0 AND change_type <> 'delete') AS n_restated,
    count(*) FILTER (n > 0 AND change_type = 'delete') AS n_removed,
    coalesce(sum(t), 0) AS old_t,
    coalesce(sum(consumption_live_t) FILTER (change_type <> 'delete'), 0) AS new_t
FROM w LEFT JOIN f ON {_FLOW_JOIN_CONDITION} GROUP BY ALL
"""
