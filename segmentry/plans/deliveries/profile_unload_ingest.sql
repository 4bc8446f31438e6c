-- uses: judged_lines
SELECT file_path, line_no, marketplace_id, country_code, profile_end, $profile_fields
FROM (
    SELECT
        file_path, line_no, marketplace_id, country_code, profile_end,
        fields[1]::BIGINT AS customer_id, fields[2] AS encrypted_customer_id,
        fields[4]::INT AS titles_viewed, fields[87]::INT AS distinct_streaming_days,
        unnest(names) AS name, unnest(numbers) AS number
    FROM judged_lines
    WHERE family = 'profiles' AND verdict = 'accepted'
)
PIVOT (max(number) FOR name IN ($profile_doubles))
