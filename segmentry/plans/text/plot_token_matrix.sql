-- uses: encoded_summaries
SELECT
    gti, (generate_subscripts(tokens, 1) - 1)::INT AS col_no, row_no, unnest(tokens) AS piece_id,
    n_rows, max_len
FROM (
    SELECT
        gti, tokens,
        row_number() OVER (ORDER BY gti) - 1 AS row_no,
        count(*) OVER () AS n_rows,
        max(len(tokens)) OVER ()::INT AS max_len
    FROM title_plots
    LEFT JOIN encoded_summaries USING (summary)
)
