-- uses: finite_profiles
WITH compared AS (
    SELECT
        country_code, profile_end, p.customer_id AS in_profiles, v.customer_id AS in_viewing,
        abs(p.total - v.total) AS gap
    FROM (
        SELECT country_code, profile_end, customer_id, round(max(minutes_viewed) * 60) AS total
        FROM finite_profiles
        GROUP BY ALL
    ) p
    FULL JOIN (
        SELECT
            country_code, profile_end, customer_id,
            round(sum(seconds_viewed) FILTER (isfinite(seconds_viewed))) AS total
        FROM title_streams
        GROUP BY ALL
    ) v USING (country_code, profile_end, customer_id)
)
SELECT
    country_code, profile_end,
    count(in_profiles) FILTER (in_viewing IS NULL) AS n_profile_only,
    count(in_viewing) FILTER (in_profiles IS NULL) AS n_viewing_only,
    count(*) FILTER (in_profiles = in_viewing AND gap IS NULL) AS n_unknown,
    count(*) FILTER (gap <= 60) AS n_agree,
    count(*) FILTER (gap > 60) AS n_differ
FROM compared
SEMI JOIN viewer_profiles USING (country_code, profile_end)
GROUP BY ALL
