-- uses: concept_vectors, plot_embeddings
SELECT
    concept_id,
    row_number() OVER (PARTITION BY concept_id ORDER BY round(cosine, 9) DESC, gti)::INT AS rank,
    gti, title, round(cosine, 3) AS similarity
FROM (
    SELECT concept_id, gti, list_cosine_similarity(concept_vector, embedding) AS cosine
    FROM concept_vectors, plot_embeddings
    WHERE embedding IS NOT NULL
)
JOIN title_plots USING (gti)
QUALIFY rank <= 10
