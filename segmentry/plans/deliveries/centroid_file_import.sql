WITH lines AS (
    SELECT
        file_path, line_no, upper(file_path[11:12]) AS country_code, file_path[14:18] AS kind,
        split(line_text, ',') AS fields,
        split(lower(first(line_text) OVER file), ',') AS headings
    FROM unload_lines
    WHERE file_path SIMILAR TO 'centroids/[A-Za-z]{2}_(genre|habit)\.csv' AND line_text <> ''
    WINDOW file AS (PARTITION BY file_path ORDER BY line_no)
    QUALIFY row_number() OVER file > 1
),
cells AS (
    SELECT
        *,
        fields[list_position(headings, 'cluster_id')] AS id,
        fields[list_position(headings, feature)] AS cell,
        try_cast(cell AS DOUBLE) AS number
    FROM (SELECT *, unnest(if(kind = 'genre', $genre_names, $habit_names)) AS feature FROM lines)
)
SELECT
    file_path, line_no, country_code, kind,
    if(id SIMILAR TO '-?[0-9]+', try_cast(id AS BIGINT), NULL) AS cluster_id,
    feature,
    if(cell SIMILAR TO '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?' AND isfinite(number), number, NULL)
        AS value
FROM cells
