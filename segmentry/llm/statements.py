"""Independent DuckDB reference queries for the expected output of the jobs with the same names."""

SIMILAR_DOCUMENTS = r"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (
        SELECT doc_id, unnest(regexp_extract_all(lower(text), '[0-9a-z\x{80}-\x{10FFFF}]+')) AS term
        FROM documents
    )
    GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf) / avg(sum(tf)) OVER () AS relative_length FROM postings GROUP BY doc_id
), weights AS (
    SELECT term, ln(1 + ((SELECT count(*) FROM lengths) - count(*) + 0.5) / (count(*) + 0.5)) AS idf
    FROM postings
    GROUP BY term
), scores AS (
    SELECT
        query_id, doc_id,
        round(sum(idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * relative_length))), 6) AS score
    FROM (SELECT doc_id AS query_id, term FROM postings WHERE doc_id % 100 = 0)
    JOIN weights USING (term)
    JOIN postings USING (term)
    JOIN lengths USING (doc_id)
    GROUP BY ALL
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores
QUALIFY rank <= 10
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest(list_transform(
            range(greatest(len(words) - 4, 1)), lambda n: array_to_string(words[n + 1:n + 5], ' ')
        )) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id
), links AS (
    SELECT here, there
    FROM (
        SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS n_shared
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = here
    JOIN sizes b ON b.doc_id = there
    WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, there FROM reachable JOIN links ON reached = here
)
SELECT
    doc_id,
    coalesce(n_shingles, 0) AS n_shingles,
    min(reached) AS component_id,
    doc_id = component_id AS kept
FROM reachable
LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, sizes.n_shingles
"""
