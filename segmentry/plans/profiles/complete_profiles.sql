-- The rescaled rows that have no null left.
-- uses: logged_profiles, feature_scaling_stats
SELECT *
FROM (
    SELECT p.* REPLACE (
        (minutes_viewed - min_minutes_viewed)
            / nullif(max_minutes_viewed - min_minutes_viewed, 0) * 100 AS minutes_viewed,
        (titles_viewed - min_titles_viewed)
            / nullif(max_titles_viewed - min_titles_viewed, 0) * 100 AS titles_viewed,
        (avg_awards - min_avg_awards)
            / nullif(max_avg_awards - min_avg_awards, 0) * 100 AS avg_awards,
        (avg_ratings - min_avg_ratings)
            / nullif(max_avg_ratings - min_avg_ratings, 0) * 100 AS avg_ratings,
        (freq_ratings - min_freq_ratings)
            / nullif(max_freq_ratings - min_freq_ratings, 0) * 100 AS freq_ratings,
        (minutes_per_day - min_minutes_per_day)
            / nullif(max_minutes_per_day - min_minutes_per_day, 0) * 100 AS minutes_per_day,
        (distinct_streaming_days - min_distinct_streaming_days)
            / nullif(max_distinct_streaming_days - min_distinct_streaming_days, 0) * 100
            AS distinct_streaming_days,
        (days_active_rate - min_days_active_rate)
            / nullif(max_days_active_rate - min_days_active_rate, 0) * 100 AS days_active_rate
    )
    FROM logged_profiles p
    JOIN feature_scaling_stats USING (country_code, profile_end)
)
WHERE COLUMNS(*) IS NOT NULL
