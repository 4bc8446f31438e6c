-- uses: segment_refresh, quartile_labels, segment_scores, segment_sizes
-- uses: segment_summary_stats, app_stats_report, refresh_restart
WITH top_titles AS (
    SELECT country_code, profile_end
    FROM title_streams
    JOIN (SELECT DISTINCT country_code, profile_end, customer_id, segment_genre_id
          FROM segment_refresh) USING (country_code, profile_end, customer_id)
    LEFT JOIN markets USING (country_code)
    GROUP BY country_code, profile_end, segment_genre_id, content_type, tconst, title, gti
    HAVING count(DISTINCT customer_id) > coalesce(max(min_customers), 1000)
    WINDOW chart AS (PARTITION BY country_code, profile_end, segment_genre_id, content_type)
    QUALIFY least(
        row_number() OVER (chart ORDER BY count(DISTINCT customer_id) DESC, tconst, gti, title),
        row_number() OVER (
            chart
            ORDER BY sum(seconds_viewed) FILTER (isfinite(seconds_viewed)) DESC, tconst, gti, title
        )
    ) <= 100
),
written AS (
    SELECT country_code, profile_end, 'labels' AS output FROM segment_refresh
    UNION ALL SELECT country_code, profile_end, 'quartile_labels' FROM quartile_labels
    UNION ALL SELECT country_code, profile_end, kind || '_scores' FROM segment_scores
    UNION ALL SELECT country_code, profile_end, kind || '_sizes' FROM segment_sizes
    UNION ALL SELECT country_code, profile_end, kind || '_stats' FROM segment_summary_stats
    UNION ALL SELECT country, strptime(date, '%Y%m%d')::DATE, 'app_stats' FROM app_stats_report
    UNION ALL SELECT country_code, profile_end, 'top_titles' FROM top_titles
    UNION ALL SELECT country_code, profile_end, kind || '_transitions' FROM refresh_restart
),
due AS (
    SELECT DISTINCT
        country_code, profile_end,
        unnest([
            'labels', 'quartile_labels', 'genre_scores', 'habit_scores', 'genre_sizes',
            'habit_sizes', 'genre_stats', 'habit_stats', 'app_stats', 'top_titles',
            'genre_transitions', 'habit_transitions'
        ]) AS output
    FROM segment_refresh
)
SELECT country_code, profile_end, output, count(written.output) AS n_rows
FROM due
LEFT JOIN written USING (country_code, profile_end, output)
GROUP BY ALL
