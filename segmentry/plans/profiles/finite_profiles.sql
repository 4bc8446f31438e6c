-- Every profile row under a number of its own, with NaN and infinity as null.
SELECT
    row_number() OVER () AS row_id,
    country_code, profile_end, customer_id, encrypted_customer_id,
    titles_viewed, distinct_streaming_days,
    CASE WHEN isfinite(COLUMNS($profile_double_names)) THEN COLUMNS($profile_double_names) END
FROM viewer_profiles
