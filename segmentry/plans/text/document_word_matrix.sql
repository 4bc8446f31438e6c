WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^ \t\r\n]+') AS words FROM documents
),
cells AS (
    SELECT doc_id, (generate_subscripts(words, 1) - 1)::INT AS col_no, unnest(words) AS word
    FROM texts
),
vocabulary AS (
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS word_id
    FROM cells
    GROUP BY word
)
SELECT
    doc_id, col_no, word_id,
    (SELECT count(*) FROM texts) AS n_rows,
    (SELECT max(len(words))::INT FROM texts) AS max_len
FROM cells
JOIN vocabulary USING (word)
