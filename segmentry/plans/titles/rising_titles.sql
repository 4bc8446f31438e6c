WITH unloads AS (SELECT DISTINCT country_code, profile_end FROM title_streams),
pairs AS (
    SELECT
        country_code, profile_end,
        last_day(profile_end - to_months(coalesce(monthly_refresh_rate, 3))) AS prev_end
    FROM unloads
    LEFT JOIN markets USING (country_code)
),
totals AS (
    SELECT
        p.country_code, p.profile_end, segment_genre_id, gti,
        sum(if(s.profile_end = p.prev_end, seconds_viewed, 0)) AS prev,
        sum(if(s.profile_end = p.profile_end, seconds_viewed, 0)) AS curr
    FROM pairs p
    SEMI JOIN unloads u ON u.country_code = p.country_code AND u.profile_end = p.prev_end
    JOIN (
        SELECT DISTINCT country_code, profile_end AS prev_end, customer_id, segment_genre_id
        FROM label_archive
    ) USING (country_code, prev_end)
    JOIN title_streams s USING (country_code, customer_id)
    WHERE gti IS NOT NULL AND isfinite(seconds_viewed)
    GROUP BY ALL
)
SELECT
    country_code, profile_end, segment_genre_id,
    row_number() OVER (
        PARTITION BY country_code, profile_end, segment_genre_id ORDER BY curr - prev DESC, gti
    )::INT AS rank,
    gti, prev / 3600 AS prev_hours, curr / 3600 AS curr_hours, (curr - prev) / 3600 AS hours_gained
FROM totals
WHERE curr > prev
QUALIFY rank <= 20
