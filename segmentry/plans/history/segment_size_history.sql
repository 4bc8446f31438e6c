-- uses: archived_sizes, label_timeline
SELECT
    s.* EXCLUDE (n_rows),
    earlier_end,
    if(earlier_end IS NULL, NULL, s.n_customers - coalesce(earlier.n_customers, 0)) AS n_change
FROM archived_sizes s
JOIN label_timeline USING (country_code, profile_end)
LEFT JOIN (SELECT * RENAME (profile_end AS earlier_end) FROM archived_sizes) earlier
    USING (country_code, earlier_end, kind, segment_id)
