-- Every profile against every centroid of its market; place 1 is its segment.
-- uses: profile_vectors, centroid_vectors
SELECT
    *,
    CASE WHEN min(distance) OVER own > 0 THEN $affinity / sum($affinity) OVER own END
        AS probability,
    row_number() OVER (own ORDER BY $nearness, line_no, cluster_id) AS place
FROM (
    SELECT *, $distance AS distance
    FROM profile_vectors
    JOIN centroid_vectors USING (country_code, kind)
)
WINDOW own AS (PARTITION BY row_id, kind)
