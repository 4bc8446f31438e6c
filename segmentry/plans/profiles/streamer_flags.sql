-- uses: flagged_profiles
SELECT
    country_code, profile_end, customer_id, minutes_viewed, titles_viewed,
    avg_awards, avg_ratings, freq_ratings, days_active_rate, is_high_streamer
FROM flagged_profiles
