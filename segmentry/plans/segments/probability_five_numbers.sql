-- uses: segment_members
SELECT
    * EXCLUDE (sorted),
    sorted[1] AS min_prob,
    sorted[ceil(0.25 * n_values)::BIGINT] AS lqt_prob,
    sorted[ceil(0.5 * n_values)::BIGINT] AS med_prob,
    sorted[ceil(0.75 * n_values)::BIGINT] AS hqt_prob,
    sorted[n_values] AS max_prob
FROM (
    SELECT
        country_code, profile_end, kind, segment_id, is_high_streamer,
        count(probability) AS n_values,
        list(probability ORDER BY probability NULLS LAST) AS sorted
    FROM segment_members
    GROUP BY ALL
)
