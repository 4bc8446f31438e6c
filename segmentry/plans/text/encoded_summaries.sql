-- The tokens and the unit vector of every distinct text that has a word.
-- uses: summary_words, word_cuts
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS text_no, * FROM summary_words),
cut AS (
    SELECT text_no, flatten(list(piece_ids ORDER BY place)) AS tokens
    FROM (SELECT text_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    JOIN word_cuts USING (word)
    GROUP BY text_no
),
axes AS (
    SELECT text_no, axis, sum(weight::DOUBLE) AS total
    FROM (
        SELECT text_no, unnest(weights) AS weight, generate_subscripts(weights, 1) AS axis
        FROM (SELECT text_no, unnest(tokens) AS piece_id FROM cut)
        JOIN encoder_pieces USING (piece_id)
    )
    GROUP BY ALL
),
sums AS (
    SELECT text_no, list(total ORDER BY axis) AS totals, sqrt(sum(total * total)) AS norm
    FROM axes
    GROUP BY text_no
    HAVING norm > 0
)
SELECT summary, tokens, list_transform(totals, lambda total: total / norm) AS embedding
FROM texts
JOIN cut USING (text_no)
LEFT JOIN sums USING (text_no)
