-- uses: finite_profiles, flagged_profiles, complete_profiles
SELECT
    p.country_code, p.profile_end,
    count(*) AS n_rows,
    count(*) FILTER (p.customer_id IS NULL) AS n_no_customer,
    count(*) FILTER (p.customer_id IS NOT NULL AND f.row_id IS NULL) AS n_outlier,
    count(*) FILTER (f.row_id IS NOT NULL AND f.is_high_streamer IS NULL) AS n_unflagged,
    count(*) FILTER (f.is_high_streamer = 1 AND c.row_id IS NULL) AS n_high_dropped,
    count(*) FILTER (f.is_high_streamer = 0 AND c.row_id IS NULL) AS n_low_dropped,
    count(*) FILTER (c.is_high_streamer = 1) AS n_high_kept,
    count(*) FILTER (c.is_high_streamer = 0) AS n_low_kept
FROM finite_profiles p
LEFT JOIN flagged_profiles f ON f.row_id = p.row_id
LEFT JOIN complete_profiles c ON c.row_id = p.row_id
GROUP BY ALL
