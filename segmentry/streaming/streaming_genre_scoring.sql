-- uses: finite_profiles, centroid_vectors
WITH usable AS MATERIALIZED (
    SELECT
        row_id, country_code, profile_end, customer_id, 'genre' AS kind,
        list_transform([$genres], lambda part: part / minutes_viewed * 100) AS vector
    FROM finite_profiles
    WHERE customer_id IS NOT NULL AND minutes_per_day < 600 AND titles_viewed < 1000
        AND minutes_viewed <> 0 AND list_count([$genres]) = 55
)
SELECT
    country_code, profile_end, customer_id,
    first(cluster_id ORDER BY gap, line_no, cluster_id) AS segment_genre_id,
    min(gap) AS distance,
    if(distance = 0, NULL, 1 / distance / sum(1 / gap)) AS probability
FROM (
    SELECT *, list_distance(vector, centre) AS gap
    FROM usable
    JOIN centroid_vectors USING (country_code, kind)
)
GROUP BY row_id, country_code, profile_end, customer_id
