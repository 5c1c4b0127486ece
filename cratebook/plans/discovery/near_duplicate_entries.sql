-- DuckDB counts edits in bytes, so the characters of a pair are first mapped to single bytes.
WITH entries AS (
    SELECT row_id, sheet_id, link, lower(album_name) AS title, lower(cover_artists) AS artist
    FROM ${checked_rows}
    WHERE artist <> '' AND length(title) >= 5
), pairs AS (
    SELECT a.row_id AS row_a, b.row_id AS row_b, sheet_id, a.title AS title_a, b.title AS title_b,
        array_to_string(list_distinct(regexp_extract_all(a.title || b.title, '(?s).')), '') AS used,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS bytes
    FROM entries a JOIN entries b USING (sheet_id, artist)
    WHERE a.row_id < b.row_id AND (a.link = b.link) IS NOT TRUE
        AND abs(length(a.title) - length(b.title)) <= 2
)
SELECT row_a, row_b, sheet_id,
    levenshtein(translate(title_a, used, bytes), translate(title_b, used, bytes))::INTEGER
        AS distance
FROM pairs
WHERE distance <= 2
