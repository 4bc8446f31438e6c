SELECT
    'labels_' || strftime(profile_end, '%Y%m%d_') || lower(country_code) || '.csv' AS file_name,
    concat(
        marketplace_id, ',', country_code, ',', customer_id, ',',
        segment_genre_id, ',', segment_habit_id, ',', is_high_streamer, ',',
        genre_prototypical_quartile, ',', habit_prototypical_quartile
    ) AS line_text
FROM label_archive
