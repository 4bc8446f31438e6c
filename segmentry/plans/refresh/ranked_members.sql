-- Segment members with the quartile of their probability among their peers.
-- uses: segment_members
WITH cuts AS (
    SELECT
        country_code, profile_end, kind, segment_id, is_high_streamer,
        list_select(
            list(round(probability, 9) ORDER BY probability NULLS LAST),
            list_transform([0.25, 0.5, 0.75], lambda p: ceil(p * count(probability))::BIGINT)
        ) AS cut
    FROM segment_members
    GROUP BY country_code, profile_end, kind, segment_id, is_high_streamer
)
SELECT
    m.*,
    CASE
        WHEN round(probability, 9) < cut[1] THEN 1
        WHEN round(probability, 9) <= cut[2] THEN 2
        WHEN round(probability, 9) <= cut[3] THEN 3
        WHEN round(probability, 9) > cut[3] THEN 4
    END AS prototypical_quartile
FROM segment_members m
JOIN cuts USING (country_code, profile_end, kind, segment_id, is_high_streamer)
