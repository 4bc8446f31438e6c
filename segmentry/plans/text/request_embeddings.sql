-- uses: request_records, encoded_summaries
SELECT request_id, record_no, coalesce(len(tokens), 0)::INT AS n_tokens, embedding
FROM request_records
LEFT JOIN encoded_summaries USING (summary)
WHERE status = 'ok'
