-- Each viewing row once per archived genre segment of its customer, with finite seconds only.
SELECT * REPLACE (if(isfinite(seconds_viewed), seconds_viewed, NULL) AS seconds_viewed)
FROM title_streams
JOIN (
    SELECT
        country_code, profile_end, customer_id, segment_genre_id,
        max(is_high_streamer) AS is_high_streamer
    FROM label_archive
    GROUP BY ALL
) USING (country_code, profile_end, customer_id)
