-- uses: centroid_distances
SELECT
    country_code, profile_end, customer_id, is_high_streamer, cluster_id AS sid, distance,
    if(probability IS NULL, NULL, pow(distance, -2) / sum(pow(distance, -2)) OVER own)
        AS p_sqre_inverse,
    if(probability IS NULL, NULL, pow(distance, -0.5) / sum(pow(distance, -0.5)) OVER own)
        AS p_sqrt_inverse
FROM centroid_distances
WHERE kind = 'habit'
WINDOW own AS (PARTITION BY row_id)
