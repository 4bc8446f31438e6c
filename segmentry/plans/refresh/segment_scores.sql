-- uses: centroid_distances
SELECT
    country_code, profile_end, kind, customer_id, is_high_streamer,
    cluster_id AS sid, distance, probability
FROM centroid_distances
