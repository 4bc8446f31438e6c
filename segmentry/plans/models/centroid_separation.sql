-- uses: centroid_vectors
WITH pairs AS (
    SELECT
        country_code, kind, a.cluster_id AS id_a, b.cluster_id AS id_b,
        list_distance(a.centre, b.centre) AS gap
    FROM centroid_vectors a
    JOIN centroid_vectors b USING (country_code, kind)
    WHERE id_a < id_b
)
SELECT
    country_code, kind, n_centroids,
    min(gap) AS min_centroid_dist, max(gap) AS max_centroid_dist, avg(gap) AS mean_centroid_dist,
    first(id_a ORDER BY gap, id_a, id_b) AS closest_a,
    first(id_b ORDER BY gap, id_a, id_b) AS closest_b
FROM (SELECT country_code, kind, count(*) AS n_centroids FROM centroid_vectors GROUP BY ALL)
LEFT JOIN pairs USING (country_code, kind)
GROUP BY ALL
