"""Brute-force reference implementations of the deduplication queries in DuckDB SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
# Maps each linked node to the smallest id in its connected component. Requires an edge table
# ``links(one, other)`` that contains both directions of every edge.
_COMPONENT_ROOTS_CTE = """
reached(node, relative) AS (
    SELECT one, one FROM links
    UNION SELECT node, other FROM reached JOIN links ON relative = one),
roots AS (SELECT node, min(relative) AS root FROM reached GROUP BY node)"""

REPEATED_SPANS = f"""
WITH words AS (
    SELECT doc_id, generate_subscripts(found, 1) AS place, unnest(found) AS word
    FROM (SELECT doc_id, {_WORDS.format("text")} AS found FROM documents)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS content, count(*) OVER ahead AS size FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
judged AS (
    SELECT *, size = 20 AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
        AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (WHERE gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT gone), ''))
        AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(found) - 3, 2)),
        lambda place: array_to_string(found[place:place + 4], ' '))) AS shingle
    FROM (SELECT doc_id, {_WORDS.format(_ASCII_LOWER)} AS found FROM documents)
    WHERE len(found) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
{_COMPONENT_ROOTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(root, doc_id) AS component_id,
    component_id = doc_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN roots ON node = doc_id"""

NEAR_DUPLICATE_VECTORS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
        AND len(list_filter(v, lambda x: x <> 0)) > 0),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable AS a JOIN usable AS b ON list_cosine_similarity(a.v, b.v) >= 0.95),
{_COMPONENT_ROOTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id AND other <> vec_id) AS n_links,
    coalesce(root, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN roots ON node = vec_id"""
