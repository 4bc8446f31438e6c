-- Rows and distinct customers of every segment in every label file.
SELECT
    country_code, profile_end, kind, segment_id,
    count(*) AS n_rows,
    count(DISTINCT customer_id) AS n_customers,
    n_customers / sum(n_rows) OVER (PARTITION BY country_code, profile_end, kind) AS size_pct
FROM (
    SELECT
        *,
        unnest(['genre', 'habit']) AS kind,
        unnest([segment_genre_id, segment_habit_id]) AS segment_id
    FROM label_archive
)
GROUP BY country_code, profile_end, kind, segment_id
