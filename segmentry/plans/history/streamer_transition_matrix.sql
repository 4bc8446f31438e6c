-- uses: paired_labels
WITH levels AS (
    SELECT
        country_code, profile_end, is_current, customer_id,
        if(max(is_high_streamer) = 1, 'high', 'low') AS level
    FROM paired_labels
    GROUP BY ALL
)
SELECT
    country_code, profile_end, coalesce(p.level, 'joined') AS prev_level,
    count(*) AS n_customers,
    nullif(count(*) FILTER (c.level = 'high'), 0) / count(*) AS to_high,
    nullif(count(*) FILTER (c.level = 'low'), 0) / count(*) AS to_low,
    nullif(count(*) FILTER (c.level IS NULL), 0) / count(*) AS churned
FROM (FROM levels WHERE NOT is_current) p
FULL JOIN (FROM levels WHERE is_current) c USING (country_code, profile_end, customer_id)
GROUP BY ALL
