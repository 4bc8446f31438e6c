-- Every delivered line with its origin, its fields and the verdict on it.
WITH located AS (
    SELECT
        *,
        regexp_extract(
            file_path,
            '\A(profiles|titles)_mkt([0-9]{1,18})_([A-Za-z]{2})_([0-9]{8})/[^/]+\z',
            ['family', 'market', 'code', 'day']
        ) AS origin,
        if(file_path LIKE 'titles%',
           ['customer_id', 'content_type', 'tconst', 'gti', 'title', 'seconds_viewed'],
           $profile_field_names) AS names,
        list_transform(split(line_text, chr(9)), lambda field: nullif(field, '')) AS fields
    FROM unload_lines
),
unreadable AS (
    SELECT DISTINCT file_path, line_no, true AS is_malformed
    FROM (SELECT file_path, line_no, unnest(names) AS name, unnest(fields) AS field FROM located)
    WHERE field IS NOT NULL AND NOT CASE
        WHEN name = 'customer_id'
            THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN name IN ('titles_viewed', 'distinct_streaming_days')
            THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS INT) IS NOT NULL
        WHEN name = 'seconds_viewed' OR list_contains($profile_double_names, name)
            THEN field SIMILAR TO '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN'
        ELSE true
    END
)
SELECT
    file_path, line_no, origin.family, names, fields,
    try_cast(origin.market AS BIGINT) AS marketplace_id,
    upper(origin.code) AS country_code,
    try_strptime(origin.day, '%Y%m%d')::DATE AS profile_end,
    CASE
        WHEN line_text = '' OR profile_end IS NULL THEN 'skipped'
        WHEN is_malformed THEN 'malformed'
        WHEN origin.family = 'profiles' AND fields[1] IS NULL THEN 'no_customer'
        ELSE 'accepted'
    END AS verdict,
    list_transform(
        fields, lambda f: if(isfinite(try_cast(f AS DOUBLE)), try_cast(f AS DOUBLE), NULL)
    ) AS numbers
FROM located
LEFT JOIN unreadable USING (file_path, line_no)
