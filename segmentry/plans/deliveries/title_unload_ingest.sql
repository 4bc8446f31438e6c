-- uses: judged_lines
SELECT
    file_path, line_no, marketplace_id, country_code, profile_end,
    fields[1]::BIGINT AS customer_id, fields[2] AS content_type, fields[3] AS tconst,
    fields[4] AS gti, fields[5] AS title, numbers[6] AS seconds_viewed
FROM judged_lines
WHERE family = 'titles' AND verdict = 'accepted'
