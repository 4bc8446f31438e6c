SELECT
    country_code, customer_id, profile_end AS as_of,
    segment_genre_id, segment_habit_id, is_high_streamer,
    min(profile_end) OVER own AS first_seen
FROM label_archive
WINDOW own AS (PARTITION BY country_code, customer_id)
QUALIFY row_number() OVER (
    own ORDER BY profile_end DESC, segment_genre_id, segment_habit_id, is_high_streamer DESC
) = 1
