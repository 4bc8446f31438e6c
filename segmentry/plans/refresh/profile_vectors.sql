-- Every complete profile as a point of each kind.
-- uses: complete_profiles
SELECT
    row_id, country_code, profile_end, customer_id, is_high_streamer,
    unnest(['genre', 'habit']) AS kind,
    unnest([[$genres], [$habits]]) AS vector
FROM complete_profiles
