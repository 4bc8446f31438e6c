-- uses: complete_profiles
SELECT country_code, profile_end, $profile_fields, days_active_rate, is_high_streamer
FROM complete_profiles
