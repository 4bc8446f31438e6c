-- uses: ranked_members
-- uses with trial settings: ranked_members
SELECT
    country_code, profile_end, kind,
    standard.segment_id AS standard_segment_id,
    trial.segment_id AS trial_segment_id,
    count(*) AS n_rows,
    count(*) FILTER (trial.prototypical_quartile > standard.prototypical_quartile)
        AS n_quartile_up,
    count(*) FILTER (trial.prototypical_quartile < standard.prototypical_quartile)
        AS n_quartile_down
FROM ranked_members standard
FULL JOIN trial_ranked_members trial USING (row_id, country_code, profile_end, kind)
GROUP BY ALL
