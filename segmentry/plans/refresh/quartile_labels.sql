-- uses: ranked_members
SELECT
    marketplace_id, g.country_code, g.profile_end, g.customer_id,
    g.segment_id AS segment_genre_id, h.segment_id AS segment_habit_id, g.is_high_streamer,
    g.prototypical_quartile AS genre_prototypical_quartile,
    h.prototypical_quartile AS habit_prototypical_quartile
FROM ranked_members g
LEFT JOIN markets USING (country_code)
JOIN ranked_members h USING (row_id)
WHERE g.kind = 'genre' AND h.kind = 'habit'
