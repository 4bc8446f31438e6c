-- uses: finite_profiles
SELECT * EXCLUDE (minutes_viewed), minutes / nullif(minutes_viewed, 0) AS share
FROM (
    SELECT
        country_code, profile_end, customer_id, minutes_viewed,
        unnest($share_names) AS metric, unnest([$shares]) AS minutes
    FROM finite_profiles
    WHERE customer_id IS NOT NULL
)
