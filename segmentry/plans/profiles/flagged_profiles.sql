-- Identified rows within the outlier limits, with gaps filled and the streamer flag.
-- uses: finite_profiles, activity_stats
SELECT
    p.* REPLACE (
        coalesce(avg_awards, 0) AS avg_awards,
        coalesce(freq_ratings, 0) AS freq_ratings,
        coalesce(avg_ratings, mean_avg_ratings) AS avg_ratings
    ),
    distinct_streaming_days / nullif(days_since_first_stream, 0) AS days_active_rate,
    (minutes_viewed >= median_minutes_viewed AND titles_viewed >= median_titles_viewed)::INT
        AS is_high_streamer
FROM finite_profiles p
JOIN activity_stats USING (country_code, profile_end)
WHERE customer_id IS NOT NULL AND $within_limits
