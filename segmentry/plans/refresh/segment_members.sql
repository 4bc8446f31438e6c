-- The nearest centroid of each kind, for the profiles that have one of both.
-- uses: centroid_distances
SELECT * RENAME (cluster_id AS segment_id)
FROM centroid_distances
WHERE place = 1
QUALIFY count(*) OVER (PARTITION BY row_id) = 2
