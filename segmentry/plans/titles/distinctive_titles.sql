-- uses: labelled_viewing, archived_sizes
WITH lifts AS (
    SELECT *, n_viewers / n_customers AS reach, reach / (all_viewers / all_customers) AS lift
    FROM (
        SELECT
            country_code, profile_end, 'genre' AS kind, segment_genre_id AS segment_id, gti,
            count(DISTINCT customer_id) AS n_viewers
        FROM labelled_viewing
        GROUP BY ALL
    )
    JOIN archived_sizes USING (country_code, profile_end, kind, segment_id)
    JOIN (
        SELECT country_code, profile_end, gti, count(DISTINCT customer_id) AS all_viewers
        FROM labelled_viewing
        GROUP BY ALL
    ) USING (country_code, profile_end, gti)
    JOIN (
        SELECT country_code, profile_end, count(DISTINCT customer_id) AS all_customers
        FROM label_archive
        GROUP BY ALL
    ) USING (country_code, profile_end)
    LEFT JOIN markets USING (country_code)
    WHERE n_viewers > coalesce(min_customers, 1000)
)
SELECT
    country_code, profile_end, segment_id AS segment_genre_id,
    row_number() OVER (
        PARTITION BY country_code, profile_end, segment_id
        ORDER BY round(lift, 6) DESC, n_viewers DESC, gti
    )::INT AS rank,
    gti, n_viewers, reach, lift
FROM lifts
QUALIFY rank <= 20
