-- The nine dashboard categories of every labelled profile.
-- uses: segment_members, flagged_profiles
SELECT
    m.country_code, m.profile_end, segment_id AS segment_genre_id,
    unnest([
        'Minutes', 'Titles', '% Active Days', '% Minutes Weekday Night', '% Minutes Weekend',
        '% Minutes TV', '% Minutes Movie', '% Minutes SVOD', '% Minutes TVOD'
    ]) AS category,
    unnest([
        minutes_viewed, titles_viewed, days_active_rate,
        minutes_weekday_night / minutes_viewed, minutes_weekend / minutes_viewed,
        minutes_tv / minutes_viewed, minutes_movie / minutes_viewed,
        minutes_svod / minutes_viewed, minutes_tvod / minutes_viewed
    ]) AS value
FROM segment_members m
JOIN flagged_profiles USING (row_id)
WHERE kind = 'genre'
