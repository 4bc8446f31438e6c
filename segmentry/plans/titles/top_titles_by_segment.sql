-- uses: labelled_viewing
SELECT
    country_code, profile_end, segment_genre_id, content_type,
    row_number() OVER (chart ORDER BY hours_viewed DESC, tconst, gti, title)::INT AS rank_by_hours,
    row_number() OVER (chart ORDER BY customers_viewed DESC, tconst, gti, title)::INT
        AS rank_by_customers,
    tconst, title, gti, hours_viewed, customers_viewed
FROM (
    SELECT
        country_code, profile_end, segment_genre_id, content_type, tconst, title, gti,
        sum(seconds_viewed) / 3600 AS hours_viewed,
        count(DISTINCT customer_id) AS customers_viewed
    FROM labelled_viewing
    GROUP BY ALL
)
LEFT JOIN markets USING (country_code)
WHERE customers_viewed > coalesce(min_customers, 1000)
WINDOW chart AS (PARTITION BY country_code, profile_end, segment_genre_id, content_type)
QUALIFY rank_by_hours <= 100 OR rank_by_customers <= 100
