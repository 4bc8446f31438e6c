-- uses: segment_members
WITH tall AS (
    SELECT
        country_code, profile_end, segment_id AS segment_genre_id,
        unnest($genre_names) AS genre, unnest(vector) AS value
    FROM segment_members
    WHERE kind = 'genre'
),
indexed AS (
    SELECT *, 100 * segment_mean / overall_mean AS genre_index
    FROM (SELECT * EXCLUDE (value), avg(value) AS segment_mean FROM tall GROUP BY ALL)
    JOIN (
        SELECT country_code, profile_end, genre, avg(value) AS overall_mean FROM tall GROUP BY ALL
    ) USING (country_code, profile_end, genre)
    WHERE segment_mean > 0 AND overall_mean > 0
)
SELECT
    country_code, profile_end, segment_genre_id,
    row_number() OVER (
        PARTITION BY country_code, profile_end, segment_genre_id
        ORDER BY round(genre_index, 6) DESC, genre
    )::INT AS rank,
    genre, segment_mean, overall_mean, genre_index
FROM indexed
QUALIFY rank <= 5
