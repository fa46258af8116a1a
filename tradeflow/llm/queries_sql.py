"""DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""


def _shingles_sql(table: str, id_column: str, words_expr: str) -> str:
    """Build SQL that selects each row's distinct five-word shingles and their count ``n``."""
    return f"""
SELECT *, count(*) OVER (PARTITION BY id) AS n
FROM (
    SELECT DISTINCT id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingle
    FROM (SELECT {id_column} AS id, {words_expr} AS words FROM {table})
    WHERE len(words) > 0)"""


_SPACED_WORDS = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+')"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS MATERIALIZED ({_shingles_sql("documents", "doc_id", _SPACED_WORDS)}),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.id, b.id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS id FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links USING (id))
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.id = doc_id) AS n_shingles,
    min(id) AS component_id, min(id) = doc_id AS kept
FROM reachable GROUP BY doc_id
"""

_BARE_WORDS = r"regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+')"

BENCHMARK_CONTAMINATION = f"""
WITH leaks AS (
    SELECT d.id AS doc_id, b.id AS item_id, count(*) / b.n AS share
    FROM ({_shingles_sql("documents", "doc_id", _BARE_WORDS)}) d
    JOIN ({_shingles_sql("benchmark", "item_id", _BARE_WORDS)}) b USING (shingle)
    GROUP BY d.id, b.id, b.n HAVING 100 * count(*) >= 80 * b.n)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
    first(item_id ORDER BY share DESC, item_id) AS item_id, coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""

WARC_ROUND_TRIP = r"""
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + CAST('0b' || bits[5 * i + 1:5 * i + 5] AS INTEGER)]), '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to,
    regexp_replace(coalesce(url, 'about:blank'), '[\x00-\x20\x7F]', '%20', 'g') AS url
FROM (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS original,
        CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits
    FROM (SELECT *, coalesce(html, '') AS payload FROM pages))
"""
