-- uses: centroid_distances
SELECT
    a.country_code, a.profile_end, kind, a.customer_id, a.is_high_streamer,
    a.cluster_id AS segment_id, a.distance,
    b.cluster_id AS runner_up_id, b.distance AS runner_up_distance
FROM centroid_distances a
JOIN centroid_distances b USING (row_id, kind)
WHERE a.place = 1 AND b.place = 2 AND a.distance >= 0.9 * b.distance
