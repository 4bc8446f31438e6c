-- uses: segment_refresh
SELECT
    country_code, profile_end, segment_habit_id, is_high_streamer,
    row_number() OVER (
        PARTITION BY country_code, profile_end, segment_habit_id, is_high_streamer
        ORDER BY hours_viewed DESC NULLS LAST, gti
    )::INT AS rank,
    gti, title, hours_viewed, customers_viewed
FROM (
    SELECT
        country_code, profile_end, segment_habit_id, is_high_streamer, gti,
        max(title) AS title,
        sum(seconds_viewed) FILTER (isfinite(seconds_viewed)) / 3600 AS hours_viewed,
        count(DISTINCT customer_id) AS customers_viewed
    FROM title_streams
    JOIN (SELECT DISTINCT * EXCLUDE (segment_genre_id) FROM segment_refresh)
        USING (country_code, profile_end, customer_id)
    WHERE gti IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 100
