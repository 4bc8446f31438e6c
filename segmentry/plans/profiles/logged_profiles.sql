-- Shares in percent, and the long-tailed measures as logarithms.
-- uses: flagged_profiles
SELECT
    row_id, country_code, profile_end, customer_id, encrypted_customer_id, is_high_streamer,
    days_since_first_stream, avg_awards, avg_ratings,
    COLUMNS($share_names) / nullif(p.minutes_viewed, 0) * 100,
    ln(nullif(greatest(COLUMNS([
        'minutes_viewed', 'titles_viewed', 'freq_ratings', 'minutes_per_day',
        'distinct_streaming_days', 'days_active_rate'
    ]) + 0.001::DOUBLE, 0), 0))
FROM flagged_profiles p
