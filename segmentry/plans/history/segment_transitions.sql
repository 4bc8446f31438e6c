-- uses: paired_labels
WITH members AS (
    SELECT DISTINCT
        country_code, profile_end, prev_end, is_current, customer_id,
        unnest(['genre', 'habit']) AS kind,
        unnest([segment_genre_id, segment_habit_id]) AS segment_id
    FROM paired_labels
)
SELECT
    country_code, profile_end, prev_end, kind,
    p.segment_id AS prev_segment_id, c.segment_id AS curr_segment_id,
    count(*) AS n_customers,
    n_customers / sum(n_customers) OVER (PARTITION BY country_code, profile_end, kind, p.segment_id)
        AS share
FROM (FROM members WHERE NOT is_current) p
FULL JOIN (FROM members WHERE is_current) c
    USING (country_code, profile_end, prev_end, kind, customer_id)
GROUP BY country_code, profile_end, prev_end, kind, p.segment_id, c.segment_id
