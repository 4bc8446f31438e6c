WITH judged AS (
    SELECT DISTINCT
        request_id,
        CASE
            WHEN content_type IS DISTINCT FROM 'text/csv' THEN 'bad_type'
            WHEN coalesce(payload, '') SIMILAR TO '[\r\n]*' THEN 'empty'
            WHEN payload || chr(10) SIMILAR TO '(("([^"]|"")*"|[^",\r\n][^,\r\n]*)?[\r\n])*'
                THEN 'ok'
            ELSE 'malformed'
        END AS status,
        if(status = 'ok', regexp_extract_all(payload, '"([^"]|"")*"|[^\r\n]+'), [NULL]) AS fields
    FROM text_requests
)
SELECT
    request_id,
    if(status = 'ok', place - 1, NULL)::INT AS record_no,
    status,
    if(field[1] = '"', replace(field[2:-2], '""', '"'), field) AS summary
FROM (SELECT *, unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM judged)
