-- uses: centroid_distances
SELECT
    country_code, profile_end, kind, cluster_id,
    count(*) FILTER (place = 1) AS n_members,
    100 * n_members / count(*) AS "percent",
    sum(if(place = 1, distance * distance, 0)) AS wss,
    sum(wss) OVER (PARTITION BY country_code, profile_end, kind) AS total_wss
FROM centroid_distances
WHERE is_high_streamer = 1
GROUP BY country_code, profile_end, kind, cluster_id
