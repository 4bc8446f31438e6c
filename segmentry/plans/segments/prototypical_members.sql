-- uses: segment_members
SELECT
    country_code, profile_end, kind, segment_id,
    row_number() OVER (
        PARTITION BY country_code, profile_end, kind, segment_id
        ORDER BY round(max(m.probability), 9) DESC, customer_id
    )::INT AS rank,
    customer_id,
    max(m.probability) AS probability
FROM segment_members m
WHERE m.probability IS NOT NULL
GROUP BY country_code, profile_end, kind, segment_id, customer_id
QUALIFY rank <= 100
