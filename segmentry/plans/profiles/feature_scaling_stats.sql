-- uses: activity_stats, logged_profiles
SELECT *
FROM activity_stats
LEFT JOIN (
    SELECT
        country_code, profile_end,
        min(minutes_viewed) AS min_minutes_viewed, max(minutes_viewed) AS max_minutes_viewed,
        min(titles_viewed) AS min_titles_viewed, max(titles_viewed) AS max_titles_viewed,
        min(avg_awards) AS min_avg_awards, max(avg_awards) AS max_avg_awards,
        min(avg_ratings) AS min_avg_ratings, max(avg_ratings) AS max_avg_ratings,
        min(freq_ratings) AS min_freq_ratings, max(freq_ratings) AS max_freq_ratings,
        min(minutes_per_day) AS min_minutes_per_day, max(minutes_per_day) AS max_minutes_per_day,
        min(distinct_streaming_days) AS min_distinct_streaming_days,
        max(distinct_streaming_days) AS max_distinct_streaming_days,
        min(days_active_rate) AS min_days_active_rate, max(days_active_rate) AS max_days_active_rate
    FROM logged_profiles
    WHERE is_high_streamer = 1
    GROUP BY ALL
) USING (country_code, profile_end)
