-- uses: centroid_distances
WITH gaps AS (
    SELECT * EXCLUDE (value, stored), count(*) AS n_members, avg(value) - min(stored) AS gap
    FROM (
        SELECT
            country_code, profile_end, kind, cluster_id,
            unnest(if(kind = 'genre', $genre_names, $habit_names)) AS feature,
            unnest(vector) AS value, unnest(centre) AS stored
        FROM centroid_distances
        WHERE is_high_streamer = 1 AND place = 1
    )
    GROUP BY ALL
)
SELECT
    country_code, profile_end, kind, cluster_id, n_members,
    sqrt(sum(gap * gap)) AS drift,
    first(feature ORDER BY round(abs(gap), 6) DESC, feature) AS top_feature,
    first(gap ORDER BY round(abs(gap), 6) DESC, feature) AS top_gap
FROM gaps
GROUP BY ALL
