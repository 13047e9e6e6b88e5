"""Reference implementations of selected corpus queries in DuckDB SQL. Written for clarity and used only in tests."""

_LOWER_CASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM words
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM (FROM shingles JOIN sizes USING (doc_id)) a JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

BASE_LICENSE_STATEMENTS = rf"""
WITH words AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), placed AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word FROM words
), onward AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER ahead AS words_ahead
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
), phrases (phrase, label) AS (
    VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'), ('cc by nc ', 'cc-by-nc')
), found AS (
    SELECT doc_id, place, label FROM onward JOIN phrases ON starts_with(words_ahead, phrase)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM words LEFT JOIN found USING (doc_id)
GROUP BY doc_id, n_words
"""

CHAT_PERSPECTIVE_TEXTS = r"""
WITH perspectives AS (
    SELECT DISTINCT conv_id, role AS perspective FROM conversations WHERE role <> 'system'
), rendered AS (
    SELECT conv_id, perspective, turn, concat(
        '<|im_start|>',
        CASE role WHEN perspective THEN 'assistant' WHEN 'system' THEN 'system' ELSE 'user name=' || role END,
        chr(10), text, '<|im_end|>', chr(10)
    ) AS text
    FROM conversations JOIN perspectives USING (conv_id)
)
SELECT conv_id, perspective, count(*)::INT AS n_turns, string_agg(text, '' ORDER BY turn) AS text
FROM rendered
GROUP BY conv_id, perspective
"""
