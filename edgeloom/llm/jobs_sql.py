"""Reference SQL for the exact corpus jobs, comparing words directly without hashing or candidate filtering."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_BETWEEN_SPACES = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _word_ngrams_sql(table: str, key: str, text: str, pattern: str, width: int) -> str:
    """Build a query for each ``word``, its 1-based ``place`` and the n-gram (``run``) of up to ``width`` it starts."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER onwards" for offset in range(width)
    )
    return f"""
    SELECT {key}, place, word, string_split(concat_ws(' ', {lead_exprs}), ' ') AS run
    FROM (
        SELECT {key}, number, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (
            SELECT {key}, row_number() OVER () AS number, regexp_extract_all({text}, '{pattern}') AS words
            FROM {table}))
    WINDOW onwards AS (PARTITION BY number ORDER BY place)"""


FIND_NEAR_DUPLICATES = f"""
WITH RECURSIVE runs AS ({_word_ngrams_sql("documents", "doc_id", _LOWERED, _BETWEEN_SPACES, 5)}),
shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle FROM runs WHERE len(run) = 5 OR place = 1)),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id) GROUP BY ALL
"""

FIND_CONTAMINATION = f"""
WITH runs AS MATERIALIZED ({_word_ngrams_sql("documents", "doc_id", _LOWERED, _ALPHANUMERIC, 10)}),
item_runs AS ({_word_ngrams_sql("benchmark", "item_id", _LOWERED, _ALPHANUMERIC, 10)}),
patterns AS MATERIALIZED (SELECT item_id, run AS pattern FROM item_runs WHERE len(run) = 10 OR place = 1),
candidates AS (
    SELECT doc_id, place, run[1:width] AS pattern
    FROM runs JOIN (SELECT DISTINCT len(pattern) AS width FROM patterns) ON width <= len(run)),
covered AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + len(pattern))) AS hit
    FROM candidates JOIN patterns USING (pattern)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS words_hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM covered GROUP BY doc_id),
sizes AS (SELECT doc_id, count(*) AS words FROM runs GROUP BY doc_id)
SELECT doc_id, coalesce(words, 0) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN hits USING (doc_id)
"""

DEDUP_SUBSTRINGS = f"""
WITH runs AS ({_word_ngrams_sql("documents", "doc_id", "text", _BETWEEN_SPACES, 20)}),
judged AS (
    SELECT doc_id, place, word, len(run) = 20 AND row_number() OVER occurrences > 1 AS repeats
    FROM runs WINDOW occurrences AS (PARTITION BY array_to_string(run, ' ') ORDER BY doc_id, place)),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
