-- uses: profile_unload_ingest
SELECT
    country_code, profile_end,
    count(*) AS n_rows,
    count(DISTINCT customer_id) AS n_customers,
    count(DISTINCT file_path) AS n_files,
    sum(minutes_viewed) AS total_minutes
FROM profile_unload_ingest
GROUP BY ALL
