-- uses: request_records, request_embeddings
SELECT request_id, record_no, received_at, status, embedding
FROM request_records
JOIN (SELECT DISTINCT request_id, received_at FROM text_requests) USING (request_id)
LEFT JOIN request_embeddings USING (request_id, record_no)
