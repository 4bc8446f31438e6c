-- uses: ranked_members, flagged_profiles
SELECT
    m.country_code, m.profile_end, kind,
    CASE grouping(segment_id, m.is_high_streamer, prototypical_quartile)
        WHEN 0 THEN 'quartile' WHEN 1 THEN 'streamer' WHEN 3 THEN 'segment' ELSE 'overall'
    END AS level,
    segment_id, m.is_high_streamer, prototypical_quartile,
    count(*) AS n_rows,
    avg(minutes_viewed) AS mean_minutes_viewed,
    avg(titles_viewed) AS mean_titles_viewed,
    avg(days_active_rate) AS mean_days_active_rate,
    avg(COLUMNS($share_names) / minutes_viewed) AS "mean_\0"
FROM ranked_members m
JOIN (
    SELECT row_id, minutes_viewed, titles_viewed, days_active_rate, $shares FROM flagged_profiles
) USING (row_id)
GROUP BY
    m.country_code, m.profile_end, kind,
    ROLLUP (segment_id, m.is_high_streamer, prototypical_quartile)
