"""Unoptimized reference implementations of the deduplication queries in DuckDB SQL.

The tests compare the Spark results against these queries.
"""

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE
words AS (SELECT doc_id, {_WORDS_SQL.format(_LOWERCASE_SQL)} AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i : i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))])
               AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON target = one)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(target) AS component_id,
       min(target) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x != 0 FOR x IN embedding])),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a, usable b
    WHERE a.vec_id != b.vec_id
      AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.95 END),
reached AS (
    SELECT vec_id, vec_id AS target FROM embeddings
    UNION SELECT vec_id, other FROM reached JOIN links ON target = one)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(target) AS component_id, min(target) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

REPEATED_PASSAGES = f"""
WITH
words AS (SELECT doc_id, {_WORDS_SQL.format("coalesce(text, '')")} AS w FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 11)) AS first_place,
           unnest([array_to_string(w[i : i + 12], ' ') FOR i IN range(1, len(w) - 11)]) AS phrase
    FROM words),
repeats AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_place, first_place + 13)) AS place FROM repeats),
placed AS (SELECT doc_id, unnest(range(1, len(w) + 1)) AS place, unnest(w) AS word FROM words),
remaining AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY ALL)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM words LEFT JOIN remaining USING (doc_id)
"""

# The text is hex-encoded, so each byte takes two characters.
REPEATED_BYTES = """
WITH
spelled AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS h, len(h) // 2 AS n FROM documents),
placed AS (
    SELECT doc_id, unnest(range(n)) AS place,
           unnest(regexp_extract_all(h, '..')) AS byte FROM spelled),
windows AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place
                                         ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS bytes
    FROM placed),
judged AS (
    SELECT * EXCLUDE (bytes),
           len(bytes) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY bytes) AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM judged),
opened AS (
    SELECT *, goes > lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered)
SELECT doc_id, n AS n_bytes, count(*) FILTER (goes) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), '')))
           AS kept_sha256
FROM spelled LEFT JOIN opened USING (doc_id) GROUP BY doc_id, n
"""
