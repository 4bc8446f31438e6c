SELECT
    country_code, profile_end,
    count(*) FILTER (v.customer_id = l.customer_id) AS n_matched,
    count(v.customer_id) - n_matched AS n_viewing_only,
    count(l.customer_id) - n_matched AS n_label_only,
    coalesce(sum(n_rows) FILTER (v.customer_id IS NULL), 0)::BIGINT AS n_anonymous_rows,
    n_matched / nullif(count(v.customer_id), 0) AS coverage
FROM (
    SELECT country_code, profile_end, customer_id, count(*) AS n_rows
    FROM title_streams
    GROUP BY ALL
) v
FULL JOIN (SELECT DISTINCT country_code, profile_end, customer_id FROM label_archive) l
    USING (country_code, profile_end, customer_id)
GROUP BY country_code, profile_end
