-- The best-scoring cut of every word into pieces, worked out from its last letter to its first.
-- uses: summary_words
WITH places AS (
    SELECT word, chr(9601) || word AS spelling, unnest(range(1, length(word) + 2)) AS place
    FROM (SELECT DISTINCT unnest(words) AS word FROM summary_words)
),
spans AS MATERIALIZED (
    SELECT word, place, size, substr(spelling, place, size) AS piece
    FROM (
        SELECT *, unnest(range(1, (SELECT max(length(piece)) + 1 FROM encoder_pieces))) AS size
        FROM places
    )
    WHERE place + size - 1 <= length(spelling)
),
options AS (
    SELECT
        word, place, list({total: coalesce(score, -100), size: size, ids: [piece_id]}) AS choices
    FROM spans
    LEFT JOIN encoder_pieces USING (piece)
    WHERE piece_id IS NOT NULL OR size = 1
    GROUP BY word, place
)
SELECT
    word,
    list_reduce(
        list(choices ORDER BY place DESC),
        lambda best, here: list_prepend(
            list_max(list_transform(here, lambda c: {
                total: c.total + best[c.size].total, size: c.size, ids: c.ids || best[c.size].ids
            })),
            best
        ),
        [{total: 0::DOUBLE, size: 0::BIGINT, ids: []::BIGINT[]}]
    )[1].ids AS piece_ids
FROM options
GROUP BY word
