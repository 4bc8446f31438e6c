-- uses: segment_refresh
WITH latest AS (
    SELECT *
    FROM (
        SELECT *, 'standing' AS side FROM label_archive
        UNION ALL BY NAME
        SELECT *, 'incoming' AS side FROM segment_refresh
    )
    QUALIFY row_number() OVER (
        PARTITION BY side, country_code, customer_id
        ORDER BY profile_end DESC, segment_genre_id, segment_habit_id
    ) = 1
)
SELECT
    country_code, customer_id,
    if(is_kept, s.segment_genre_id, i.segment_genre_id) AS segment_genre_id,
    if(is_kept, s.segment_habit_id, i.segment_habit_id) AS segment_habit_id,
    if(is_kept, s.profile_end, i.profile_end) AS as_of,
    CASE
        WHEN s.side IS NULL THEN 'inserted'
        WHEN is_kept THEN 'kept'
        WHEN s.segment_genre_id <> i.segment_genre_id THEN 'updated'
        WHEN s.segment_habit_id <> i.segment_habit_id THEN 'updated'
        ELSE 'confirmed'
    END AS change,
    s.segment_genre_id AS old_genre_id,
    s.segment_habit_id AS old_habit_id
FROM (
    SELECT
        country_code, customer_id, s, i, i.side IS NULL OR i.profile_end < s.profile_end AS is_kept
    FROM (FROM latest WHERE side = 'standing') s
    FULL JOIN (FROM latest WHERE side = 'incoming') i USING (country_code, customer_id)
)
