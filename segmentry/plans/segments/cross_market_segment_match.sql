-- uses: profile_vectors, centroid_vectors
WITH nearest AS (
    SELECT
        row_id, p.country_code, profile_end, c.country_code AS market, cluster_id,
        list_distance(vector, centre) AS distance
    FROM profile_vectors p
    JOIN centroid_vectors c USING (kind)
    WHERE kind = 'genre'
    QUALIFY row_number() OVER (
        PARTITION BY row_id, market ORDER BY distance, line_no, cluster_id
    ) = 1
)
SELECT
    other.country_code, other.profile_end, own.cluster_id AS segment_genre_id,
    other.market AS other_country, other.cluster_id AS other_segment_id,
    count(*) AS n_rows,
    n_rows / sum(n_rows) OVER (
        PARTITION BY other.country_code, other.profile_end, own.cluster_id, other.market
    ) AS share,
    avg(other.distance) AS mean_distance
FROM nearest other
LEFT JOIN nearest own ON own.row_id = other.row_id AND own.market = own.country_code
WHERE other.market <> other.country_code
GROUP BY other.country_code, other.profile_end, own.cluster_id, other.market, other.cluster_id
