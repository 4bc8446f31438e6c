WITH viewers AS (
    SELECT *, count(*) OVER (PARTITION BY country_code, profile_end, gti) AS n_viewers
    FROM (
        SELECT DISTINCT country_code, profile_end, customer_id, gti
        FROM title_streams
        WHERE customer_id IS NOT NULL AND gti IS NOT NULL
    )
), pairs AS (
    SELECT
        country_code, profile_end, a.gti, b.gti AS other_gti,
        a.n_viewers, b.n_viewers AS other_viewers, count(*) AS n_shared
    FROM viewers a
    JOIN viewers b USING (country_code, profile_end, customer_id)
    WHERE a.gti <> b.gti
    GROUP BY ALL
)
SELECT
    country_code, profile_end, gti,
    row_number() OVER (
        PARTITION BY country_code, profile_end, gti ORDER BY jaccard DESC, n_shared DESC, other_gti
    )::INT AS rank,
    other_gti, n_viewers, other_viewers, n_shared, jaccard
FROM (SELECT *, n_shared / (n_viewers + other_viewers - n_shared) AS jaccard FROM pairs)
QUALIFY rank <= 10
