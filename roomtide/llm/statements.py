"""Reference DuckDB SQL for the exact queries, written to be easy to verify rather than fast."""

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT own.doc_id, other.doc_id AS other_id, 2 * count(*) = own.n_shingles + other.n_shingles AS same
    FROM sized AS own JOIN sized AS other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (own.n_shingles + other.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON links.doc_id = reachable.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id,
       coalesce((SELECT min(other_id) FROM links WHERE same AND links.doc_id = sizes.doc_id), doc_id) AS original_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""
