"""Brute-force reference implementations of selected queries in DuckDB SQL."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ASCII_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM spaced WINDOW same AS (PARTITION BY text)"""

REPEATED_PASSAGES = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place,
           width = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all({_ASCII_LOWER_SQL}, '{_WORD_PATTERN}') AS words FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""
