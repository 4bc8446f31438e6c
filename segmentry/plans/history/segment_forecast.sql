-- uses: segment_transitions, archived_sizes, label_timeline
WITH RECURSIVE rates AS (
    SELECT
        country_code, kind, prev_segment_id AS segment_id, curr_segment_id,
        sum(n_customers) / sum(sum(n_customers)) OVER (
            PARTITION BY country_code, kind, prev_segment_id
        ) AS rate
    FROM segment_transitions
    WHERE prev_segment_id IS NOT NULL
    GROUP BY country_code, kind, prev_segment_id, curr_segment_id
),
steps AS (
    SELECT country_code, kind, 0 AS step, segment_id, n_customers::DOUBLE AS expected_customers
    FROM archived_sizes
    JOIN label_timeline USING (country_code, profile_end)
    WHERE is_latest
    UNION ALL
    SELECT
        country_code, kind, step + 1, if(rate IS NULL, segment_id, curr_segment_id),
        sum(expected_customers * coalesce(rate, 1))
    FROM steps
    LEFT JOIN rates USING (country_code, kind, segment_id)
    WHERE step < 8
    GROUP BY ALL
)
SELECT * FROM steps WHERE step > 0
