-- The silhouette by its definition, from every pair of members.
-- uses: centroid_distances
WITH members AS (FROM centroid_distances WHERE is_high_streamer = 1 AND place = 1),
to_segments AS (
    SELECT
        country_code, profile_end, kind, m.row_id, m.cluster_id AS segment_id,
        o.cluster_id AS other_id,
        avg(pow(list_distance(m.vector, o.vector), 2)) FILTER (m.row_id <> o.row_id) AS gap
    FROM members m
    JOIN members o USING (country_code, profile_end, kind)
    GROUP BY ALL
),
scored AS (
    SELECT
        country_code, profile_end, kind, segment_id,
        min(gap) FILTER (other_id = segment_id) AS a,
        min(gap) FILTER (other_id <> segment_id) AS b,
        CASE
            WHEN b IS NULL THEN NULL
            WHEN a IS NULL OR a = b THEN 0
            ELSE (b - a) / greatest(a, b)
        END AS value
    FROM to_segments
    GROUP BY country_code, profile_end, kind, segment_id, row_id
)
SELECT
    country_code, profile_end, kind, segment_id,
    count(*) AS n_members,
    avg(value) AS silhouette,
    sum(sum(value)) OVER everyone / sum(count(*)) OVER everyone AS overall_silhouette
FROM scored
GROUP BY country_code, profile_end, kind, segment_id
WINDOW everyone AS (PARTITION BY country_code, profile_end, kind)
