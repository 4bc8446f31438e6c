-- uses: segment_members, refresh_windows
SELECT
    g.country_code, g.profile_end, profile_begin, g.customer_id,
    h.segment_id AS segment_habit_id, g.segment_id AS segment_genre_id, g.is_high_streamer
FROM segment_members g
JOIN refresh_windows USING (country_code, profile_end)
JOIN segment_members h USING (row_id)
WHERE g.kind = 'genre' AND h.kind = 'habit'
