-- uses: segment_refresh
SELECT
    country_code, profile_end, segment_genre_id, segment_habit_id,
    count(DISTINCT customer_id) AS n_customers,
    n_customers / sum(n_customers) OVER genre AS share_of_genre,
    n_customers / sum(n_customers) OVER habit AS share_of_habit,
    share_of_genre / (sum(n_customers) OVER habit / sum(n_customers) OVER everyone) AS lift
FROM segment_refresh
GROUP BY country_code, profile_end, segment_genre_id, segment_habit_id
WINDOW
    genre AS (PARTITION BY country_code, profile_end, segment_genre_id),
    habit AS (PARTITION BY country_code, profile_end, segment_habit_id),
    everyone AS (PARTITION BY country_code, profile_end)
