-- The concepts that have a vector.
-- uses: encoded_summaries
SELECT concept_id, embedding AS concept_vector
FROM concept_pitches
JOIN encoded_summaries USING (summary)
WHERE embedding IS NOT NULL
