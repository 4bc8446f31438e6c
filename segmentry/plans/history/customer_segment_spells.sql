-- uses: label_timeline
WITH stays AS (
    SELECT
        country_code, customer_id, profile_end, file_no, is_latest,
        min(segment_genre_id) AS segment
    FROM label_archive
    JOIN label_timeline USING (country_code, profile_end)
    GROUP BY ALL
),
marked AS (
    SELECT *, lag(file_no) OVER own = file_no - 1 AND lag(segment) OVER own = segment AS goes_on
    FROM stays
    WINDOW own AS (PARTITION BY country_code, customer_id ORDER BY file_no)
),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER own AS spell
    FROM marked
    WINDOW own AS (PARTITION BY country_code, customer_id ORDER BY file_no)
)
SELECT
    country_code, customer_id, min(profile_end) AS first_end, max(profile_end) AS last_end,
    segment AS segment_genre_id, count(*)::INT AS n_refreshes, bool_or(is_latest) AS is_current
FROM numbered
GROUP BY country_code, customer_id, spell, segment
