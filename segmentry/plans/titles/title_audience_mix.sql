-- uses: labelled_viewing
WITH leaders AS (
    SELECT
        country_code, profile_end, gti, segment_genre_id AS top_segment_id,
        count(DISTINCT customer_id) AS top_viewers
    FROM labelled_viewing
    GROUP BY country_code, profile_end, gti, segment_genre_id
    QUALIFY row_number() OVER (
        PARTITION BY country_code, profile_end, gti ORDER BY top_viewers DESC, segment_genre_id
    ) = 1
)
SELECT
    country_code, profile_end, gti,
    count(DISTINCT customer_id) AS n_viewers,
    count(DISTINCT segment_genre_id) AS n_segments,
    top_segment_id,
    top_viewers / n_viewers AS top_share,
    count(DISTINCT customer_id) FILTER (is_high_streamer = 1) / n_viewers AS high_share
FROM labelled_viewing
JOIN leaders USING (country_code, profile_end, gti)
GROUP BY country_code, profile_end, gti, top_segment_id, top_viewers
