"""DuckDB reference queries for testing the corpus reports that can be expressed in SQL.

The queries are written for clarity and are not intended to run at scale.
"""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
        FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM lowered
), members AS (
    SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n, other.n
    HAVING 100 * count(*) >= 75 * (one.n + other.n - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, target FROM reached JOIN links ON source = other_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

REPEATED_WORDS_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM documents)
), windows AS (
    SELECT *, count(*) OVER ahead = 50 AS is_whole, string_agg(word, ' ') OVER ahead AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), starts AS (
    SELECT doc_id, word, place, is_whole AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat FROM windows
), verdicts AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN verdicts USING (doc_id) GROUP BY doc_id
"""
