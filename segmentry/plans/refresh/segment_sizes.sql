-- uses: segment_members
SELECT
    country_code, profile_end, kind, segment_id,
    count(DISTINCT customer_id) AS n_customers,
    n_customers / sum(count(*)) OVER (PARTITION BY country_code, profile_end, kind) AS size_pct
FROM segment_members
GROUP BY country_code, profile_end, kind, segment_id
