-- uses: encoded_summaries
SELECT gti, coalesce(len(tokens), 0)::INT AS n_tokens, embedding
FROM title_plots
LEFT JOIN encoded_summaries USING (summary)
