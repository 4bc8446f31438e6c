WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) = 64
        AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
)
SELECT
    vec_id,
    row_number() OVER (PARTITION BY vec_id ORDER BY round(cosine, 9) DESC, neighbour_id)::INT
        AS rank,
    neighbour_id, round(cosine, 3) AS similarity
FROM (
    SELECT a.vec_id, b.vec_id AS neighbour_id, list_cosine_similarity(a.vector, b.vector) AS cosine
    FROM usable a
    JOIN usable b ON a.vec_id <> b.vec_id
)
QUALIFY rank <= 5
