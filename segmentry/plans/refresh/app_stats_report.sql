-- uses: dashboard_values
SELECT
    country_code AS country,
    unnest(['Mean', 'Median']) AS statistic,
    category,
    strftime(profile_end, '%Y%m%d') AS date,
    unnest(figures) AS value,
    coalesce(name, segment_genre_id::VARCHAR, 'Overall') AS segment,
    segment_genre_id
FROM (
    SELECT
        country_code, profile_end, category, segment_genre_id,
        [avg(value), quantile_disc(value, 0.5)] AS figures
    FROM dashboard_values
    GROUP BY country_code, profile_end, category, ROLLUP (segment_genre_id)
)
LEFT JOIN (
    SELECT country_code, segment_genre_id, min(segment_easy_name) AS name
    FROM segment_names
    GROUP BY ALL
) USING (country_code, segment_genre_id)
