-- uses: concept_plot_search, labelled_viewing, archived_sizes
SELECT
    concept_id, country_code, profile_end, segment_genre_id,
    count(DISTINCT customer_id) AS n_viewers, n_customers, n_viewers / n_customers AS reach
FROM concept_plot_search
JOIN labelled_viewing USING (gti)
JOIN (SELECT *, segment_id AS segment_genre_id FROM archived_sizes WHERE kind = 'genre')
    USING (country_code, profile_end, segment_genre_id)
GROUP BY concept_id, country_code, profile_end, segment_genre_id, n_customers
