-- uses: answer_concept_sorting
SELECT
    make_timestamp(epoch_us(coalesce(sent_at, received_at)))::DATE AS day,
    concept_id,
    count(*) AS n_records,
    count(*) FILTER (epoch_us(received_at) - epoch_us(sent_at) > 86400000000) AS n_late
FROM answer_concept_sorting
JOIN (SELECT DISTINCT request_id, sent_at, received_at FROM text_requests) USING (request_id)
WHERE concept_id IS NOT NULL
GROUP BY ALL
