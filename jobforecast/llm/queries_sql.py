"""Brute-force DuckDB reference queries for the operators that can be fully expressed in SQL."""

_COMPONENTS = """reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

NEAR_DEDUP = rf"""WITH RECURSIVE
words AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
nodes AS (
    SELECT id, list_distinct([array_to_string(w[n + 1:n + 5], ' ')
                              FOR n IN range(greatest(len(w) - 4, least(len(w), 1)))]) AS shingles
    FROM words),
postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS (
    SELECT a.id, b.id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
{_COMPONENTS}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)"""

EMBEDDING_DEDUP = f"""WITH RECURSIVE
nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS (
    SELECT * FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.id <> b.id
    WHERE if(len(a.v) = len(b.v), list_cosine_similarity(a.v, b.v), 0) >= 0.98),
{_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
       component_id, id = component_id AS kept
FROM components"""

SUFFIX_DEDUP = """WITH
texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
places AS (SELECT doc_id, data, unnest(range(1, octet_length(data) + 1)) AS place FROM texts),
strings AS (SELECT doc_id, place, data[place:place + 99] AS string FROM places),
repeats AS (
    SELECT doc_id, place, hex(string[1:1]) AS byte, octet_length(string) = 100
           AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1 AS repeated
    FROM strings),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS gone
    FROM repeats),
bytes AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
           AS kept_sha256
FROM texts LEFT JOIN bytes USING (doc_id) GROUP BY doc_id"""
