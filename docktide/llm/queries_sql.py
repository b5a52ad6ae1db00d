"""Brute-force DuckDB reference queries for validating corpus jobs on small tables."""

# Transitive closure of the symmetric edge list links(one, other): pairs each row in numbered(row) with every row
# reachable from it, including itself.
_REACHABILITY_CTE = """
reached(row, other) AS (
    SELECT row, row FROM numbered
    UNION
    SELECT reached.row, links.other FROM reached JOIN links ON links.one = reached.other
)"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, list_distinct([
        concat_ws(' ', run[1], run[2], run[3])
        FOR run IN list_zip(words, words[2:], words[3:])[:greatest(len(words) - 2, 1)]
    ]) AS shingles
    FROM worded
),
held AS (SELECT row, len(shingles) AS size, unnest(shingles) AS shingle FROM numbered),
links AS MATERIALIZED (
    SELECT a.row AS one, b.row AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.row, b.row, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),{_REACHABILITY_CTE}
SELECT own.doc_id, len(own.shingles) AS n_shingles, min(member.doc_id) AS component_id,
    component_id IS NOT DISTINCT FROM own.doc_id AS kept
FROM numbered own JOIN reached USING (row) JOIN numbered member ON member.row = reached.other
GROUP BY own.row, own.doc_id, n_shingles
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
),
usable AS MATERIALIZED (
    SELECT * FROM numbered
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.row AS one, b.row AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.row <> b.row
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
),{_REACHABILITY_CTE}
SELECT own.vec_id, (SELECT count(*) FROM links WHERE one = own.row) AS n_links, min(member.vec_id) AS component_id,
    min(member.vec_id) IS NOT DISTINCT FROM own.vec_id AS kept
FROM numbered own JOIN reached USING (row) JOIN numbered member ON member.row = reached.other
GROUP BY own.row, own.vec_id
"""

WARC_ROUND_TRIP = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
compared AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS largest,
        strlen(payload) >= 1000 AND page_id IS DISTINCT FROM largest AS is_revisit
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, largest, NULL) AS refers_to
FROM compared
"""
