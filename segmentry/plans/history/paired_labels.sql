-- The rows of every two label files that lie one refresh period apart, under the later date.
-- uses: refresh_windows
WITH files AS (SELECT DISTINCT country_code, profile_end FROM label_archive),
sides AS (
    SELECT
        country_code, profile_end, prev_end,
        unnest([prev_end, profile_end]) AS own_end,
        unnest([false, true]) AS is_current
    FROM refresh_windows
    SEMI JOIN files USING (country_code, profile_end)
    SEMI JOIN (SELECT * RENAME (profile_end AS prev_end) FROM files) USING (country_code, prev_end)
)
SELECT *
FROM sides
JOIN (SELECT * RENAME (profile_end AS own_end) FROM label_archive) USING (country_code, own_end)
