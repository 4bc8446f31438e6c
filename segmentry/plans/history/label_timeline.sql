-- Every label file with its place among the files of its market.
SELECT
    *,
    row_number() OVER market AS file_no,
    lag(profile_end) OVER market AS earlier_end,
    lead(profile_end) OVER market IS NULL AS is_latest
FROM (SELECT DISTINCT country_code, profile_end FROM label_archive)
WINDOW market AS (PARTITION BY country_code ORDER BY profile_end)
