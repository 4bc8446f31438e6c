-- uses: centroid_distances
SELECT
    country_code, profile_end, customer_id, metric,
    if(gap IS NULL, NULL, cluster_id) AS segment_genre_id,
    round(gap, 9) AS distance
FROM (
    SELECT
        *,
        unnest(['manhattan', 'cosine']) AS metric,
        unnest([
            list_sum(list_transform(vector, lambda x, i: abs(x - centre[i]))),
            1 - list_dot_product(vector, centre) / nullif(
                sqrt(list_dot_product(vector, vector)) * sqrt(list_dot_product(centre, centre)), 0
            )
        ]) AS gap
    FROM centroid_distances
    WHERE kind = 'genre'
)
QUALIFY row_number() OVER (
    PARTITION BY row_id, metric ORDER BY round(gap, 9) NULLS LAST, line_no, cluster_id
) = 1
