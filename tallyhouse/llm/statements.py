"""Plain SQL statements, in DuckDB's dialect, of what some corpus queries return. The tests compare the two."""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        generate_series(1, greatest(len(words) - 2, least(len(words), 1))),
        lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingles
    FROM split
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS node FROM documents
    UNION SELECT r.doc_id, l.partner FROM reached r JOIN links l ON l.doc_id = r.node
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(node) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sets s
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS first_id FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM payloads
"""
