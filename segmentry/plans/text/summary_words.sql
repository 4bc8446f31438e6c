-- The words of every distinct plot, concept and answer.
-- uses: request_records
SELECT summary, regexp_extract_all(summary, '[^ \t\r\n]+') AS words
FROM (
    SELECT summary FROM title_plots
    UNION SELECT summary FROM concept_pitches
    UNION SELECT summary FROM request_records
)
