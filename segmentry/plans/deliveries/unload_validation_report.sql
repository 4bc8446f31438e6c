-- uses: judged_lines
SELECT
    split_part(file_path, '/', 1) AS folder,
    count(DISTINCT file_path) AS n_files,
    count(*) AS n_lines,
    count(*) FILTER (verdict = 'skipped') AS n_skipped,
    count(*) FILTER (verdict = 'malformed') AS n_malformed,
    count(*) FILTER (verdict = 'no_customer') AS n_no_customer,
    count(*) FILTER (verdict = 'accepted') AS n_accepted,
    count(*) FILTER (verdict = 'accepted' AND len(fields) < len(names)) AS n_short,
    count(*) FILTER (verdict = 'accepted' AND len(fields) > len(names)) AS n_long
FROM judged_lines
GROUP BY ALL
