-- uses: labelled_viewing
WITH RECURSIVE audiences AS (
    SELECT
        country_code, profile_end, segment_genre_id, gti, list(DISTINCT customer_id) AS viewers
    FROM labelled_viewing
    WHERE gti IS NOT NULL
    GROUP BY ALL
), picks AS (
    SELECT
        country_code, profile_end, segment_genre_id, count(DISTINCT customer_id) AS n_customers,
        0 AS pick_no, '' AS gti, 0::BIGINT AS n_viewers, 0::BIGINT AS n_new,
        []::BIGINT[] AS reached
    FROM label_archive
    GROUP BY country_code, profile_end, segment_genre_id
    UNION ALL
    SELECT
        country_code, profile_end, segment_genre_id, n_customers, pick_no + 1, a.gti, len(viewers),
        len(viewers) - len(list_intersect(viewers, reached)) AS added,
        list_distinct(reached || viewers)
    FROM picks
    JOIN audiences a USING (country_code, profile_end, segment_genre_id)
    WHERE pick_no < 10 AND added > 0
    QUALIFY row_number() OVER (
        PARTITION BY country_code, profile_end, segment_genre_id ORDER BY added DESC, a.gti
    ) = 1
)
SELECT
    country_code, profile_end, segment_genre_id, pick_no, gti, n_viewers, n_new,
    len(reached) AS n_reached, n_reached / n_customers AS reach
FROM picks
WHERE pick_no > 0
