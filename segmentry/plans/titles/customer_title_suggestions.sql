WITH members AS (
    SELECT country_code, profile_end, customer_id, min(segment_genre_id) AS segment_genre_id
    FROM label_archive
    GROUP BY ALL
), charts AS (
    SELECT
        country_code, profile_end, segment_genre_id, gti, count(DISTINCT customer_id) AS n_viewers
    FROM title_streams
    JOIN members USING (country_code, profile_end, customer_id)
    WHERE gti IS NOT NULL
    GROUP BY ALL
)
SELECT
    country_code, profile_end, customer_id,
    row_number() OVER (
        PARTITION BY country_code, profile_end, customer_id ORDER BY n_viewers DESC, gti
    )::INT AS rank,
    segment_genre_id, gti, n_viewers
FROM members
JOIN charts USING (country_code, profile_end, segment_genre_id)
ANTI JOIN title_streams USING (country_code, profile_end, customer_id, gti)
QUALIFY rank <= 10
