-- The stored centroids of both kinds.
SELECT 'genre' AS kind, country_code, cluster_id, line_no, [$genres] AS centre FROM genre_centroids
UNION ALL
SELECT 'habit', country_code, cluster_id, line_no, [$habits] FROM habit_centroids
