"""Reference implementations of the corpus queries, as far as plain DuckDB SQL over the corpus tables can express them.

These queries favor readability over scalability. The tests compare the output of the Spark jobs against them.
"""

# Distinct shingles of the ``words`` column.
SHINGLES_SQL = """
    list_distinct(list_transform(
        list_zip(words, words[2:], words[3:], words[4:], words[5:])[:greatest(len(words) - 4, 1)],
        lambda run: concat_ws(' ', run[1], run[2], run[3], run[4], run[5])
    ))
"""
ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
LOWER_TEXT_SQL = ASCII_LOWER_SQL.format("coalesce(text, '')")

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH items AS (
    SELECT item_id, text, {SHINGLES_SQL} AS shingles
    FROM (SELECT DISTINCT item_id, text, regexp_extract_all(lower(text), '[\pL\pN]+') AS words FROM benchmark)
), document_shingles AS (
    SELECT doc_id, unnest({SHINGLES_SQL}) AS shingle
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words FROM documents)
)
SELECT DISTINCT doc_id, item_id, n_shingles, count(*) AS n_shared, count(*) / n_shingles AS containment
FROM document_shingles
JOIN (SELECT item_id, text, len(shingles) AS n_shingles, unnest(shingles) AS shingle FROM items) USING (shingle)
GROUP BY doc_id, item_id, text, n_shingles
HAVING 100 * count(*) >= 75 * n_shingles
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, {SHINGLES_SQL} AS shingles, len(shingles) AS n_shingles
    FROM (
        SELECT doc_id, regexp_extract_all({LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
), postings AS (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM postings AS one JOIN postings AS other USING (shingle)
    GROUP BY a, b, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sets JOIN reachable USING (doc_id) GROUP BY ALL
"""

URL_VERDICTS_SQL = f"""
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id,
           {ASCII_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# The license report columns that depend only on the base names of the license families.
LICENSE_NAME_PLACES_SQL = rf"""
WITH names (label, phrase) AS (
    VALUES ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
           ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
), texts AS (
    SELECT doc_id,
           regexp_extract_all({LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, label, place
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    JOIN names ON word = phrase[1] JOIN texts USING (doc_id)
    WHERE words[place + 1:place + len(phrase)] = phrase
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY ALL
"""
