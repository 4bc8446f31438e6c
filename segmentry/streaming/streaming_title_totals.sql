SELECT
    s.country_code, s.profile_end, segment_genre_id, gti,
    sum(seconds_viewed) FILTER (isfinite(seconds_viewed)) / 3600 AS hours_viewed,
    count(DISTINCT s.customer_id) AS customers_viewed
FROM title_streams s
ASOF LEFT JOIN (
    SELECT country_code, customer_id, profile_end, min(segment_genre_id) AS segment_genre_id
    FROM label_archive
    GROUP BY ALL
) l ON l.country_code = s.country_code
    AND l.customer_id = s.customer_id
    AND l.profile_end <= s.profile_end
WHERE gti IS NOT NULL
GROUP BY ALL
