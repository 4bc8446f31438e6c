-- uses: concept_vectors, request_embeddings
SELECT request_id, record_no, concept_id, round(cosine, 3) AS similarity
FROM (
    SELECT *, list_cosine_similarity(concept_vector, embedding) AS cosine
    FROM request_embeddings
    LEFT JOIN concept_vectors ON embedding IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY request_id, record_no ORDER BY round(cosine, 9) DESC, concept_id
) = 1
