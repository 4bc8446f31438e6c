-- What is learned from all identified rows of an unload, outliers included.
-- uses: finite_profiles
SELECT
    country_code, profile_end,
    count(*) AS n_rows,
    avg(avg_ratings) AS mean_avg_ratings,
    quantile_disc(minutes_viewed, 0.5) AS median_minutes_viewed,
    quantile_disc(titles_viewed, 0.5)::DOUBLE AS median_titles_viewed
FROM finite_profiles
WHERE customer_id IS NOT NULL
GROUP BY ALL
