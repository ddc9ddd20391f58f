"""Brute-force reference SQL (DuckDB) for three corpus reports, over views named after the tables.

The queries compare words rather than hashes and evaluate every window, pair and rule. The tests use them to
validate the Spark jobs; no job runs them.
"""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ASCII_LOWER_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

REPEATED_PASSAGES_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(ifnull(text, ''), {_WORD_PATTERN}) AS words FROM documents),
placed AS (
    SELECT *, if(count(*) OVER ahead = 20, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
judged AS (
    SELECT doc_id, word, place, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM (SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
                    AS repeats FROM placed))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(ifnull(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_ASCII_LOWER_ARGS}), {_WORD_PATTERN}) AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 5),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS MATERIALIZED (
    SELECT one.doc_id AS here, other.doc_id AS there
    FROM (FROM shingles NATURAL JOIN sizes) one JOIN (FROM shingles NATURAL JOIN sizes) other USING (shingle)
    GROUP BY 1, 2 HAVING 100 * count(*) >= 75 * (max(one.n_shingles + other.n_shingles) - count(*))),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, there FROM reached JOIN links ON other_id = here)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sizes NATURAL JOIN reached GROUP BY 1, 2
"""

URL_VERDICTS_SQL = f"""
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/'))
SELECT DISTINCT ON (page_id) page_id, host, path, rule_host || rule_path AS rule, ifnull(verdict, 'allow') AS verdict
FROM (SELECT page_id, translate(regexp_extract(ifnull(url, ''), '://([^/?#]*)', 1), {_ASCII_LOWER_ARGS}) AS host,
             regexp_extract(ifnull(url, ''), '://[^/?#]*([^?#]*)', 1) AS path FROM pages)
LEFT JOIN rules ON suffix('.' || host, '.' || rule_host) AND prefix(path, rule_path)
ORDER BY length(rule) DESC
"""
