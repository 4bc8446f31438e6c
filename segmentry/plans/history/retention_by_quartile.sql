-- uses: paired_labels
SELECT
    country_code, profile_end,
    p.segment_genre_id AS prev_segment_id, p.genre_prototypical_quartile AS prev_quartile,
    count(DISTINCT p.customer_id) AS n_customers,
    count(DISTINCT p.customer_id) FILTER (c.segment_genre_id = p.segment_genre_id) AS n_stayed,
    count(DISTINCT c.customer_id) - n_stayed AS n_moved,
    n_customers - count(DISTINCT c.customer_id) AS n_churned,
    n_stayed / n_customers AS stay_rate
FROM (SELECT DISTINCT * FROM paired_labels WHERE NOT is_current) p
LEFT JOIN (SELECT DISTINCT * FROM paired_labels WHERE is_current) c
    USING (country_code, profile_end, customer_id)
GROUP BY country_code, profile_end, prev_segment_id, prev_quartile
