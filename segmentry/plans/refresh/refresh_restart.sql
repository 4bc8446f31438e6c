-- uses: label_store_overwrite, quartile_labels, refresh_windows
WITH pairs AS (
    SELECT country_code, profile_end, prev_end
    FROM refresh_windows w
    SEMI JOIN quartile_labels USING (country_code, profile_end)
    SEMI JOIN label_store_overwrite l
        ON l.country_code = w.country_code AND l.profile_end = w.prev_end
),
members AS (
    SELECT
        country_code, profile_end AS file_end, customer_id,
        unnest(['genre', 'habit']) AS kind,
        unnest([segment_genre_id, segment_habit_id]) AS segment_id
    FROM label_store_overwrite
),
paired AS (FROM pairs JOIN members USING (country_code))
SELECT
    country_code, profile_end, prev_end, kind,
    p.segment_id AS prev_segment_id, c.segment_id AS curr_segment_id,
    count(DISTINCT customer_id) AS n_customers,
    n_customers / sum(n_customers) OVER (PARTITION BY country_code, profile_end, kind, p.segment_id)
        AS share
FROM (FROM paired WHERE file_end = prev_end) p
FULL JOIN (FROM paired WHERE file_end = profile_end) c
    USING (country_code, profile_end, prev_end, kind, customer_id)
GROUP BY country_code, profile_end, prev_end, kind, p.segment_id, c.segment_id
