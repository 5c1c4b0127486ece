-- DuckDB counts edits in bytes, so the characters of a pair are first mapped to single bytes.
WITH names AS (
    SELECT row_id, sheet_id, link, unnest(['title', 'artists']) AS field,
        lower(unnest([r.album_name, r.cover_artists])) AS typed,
        lower(trim(regexp_replace(unnest([c.album_name, c.cover_artists]),
            '^=T\("([^\n]*)"\)\z', '\1'), space)) AS recorded
    FROM ${checked_rows} r JOIN ${record_cells} c USING (link), ${white_space}
), spelled AS (
    SELECT typed, recorded,
        list_distinct([substr(' ' || typed || ' ', i + 1, 3) FOR i IN range(length(typed))]) AS ours,
        list_distinct([substr(' ' || recorded || ' ', i + 1, 3) FOR i IN range(length(recorded))])
            AS theirs,
        array_to_string(list_distinct(regexp_extract_all(typed || recorded, '(?s).')), '') AS used,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM (SELECT DISTINCT typed, recorded FROM names WHERE typed <> '' AND recorded <> '')
), measured AS (
    SELECT typed, recorded,
        levenshtein(translate(typed, used, bytes), translate(recorded, used, bytes)) AS edits,
        greatest(len(list_intersect(ours, theirs)) / least(len(ours), len(theirs)),
            if(edits <= 2, 1 - edits / greatest(length(typed), length(recorded)), 0)) AS likeness
    FROM spelled
), fields AS (SELECT * FROM names LEFT JOIN measured USING (typed, recorded))
SELECT row_id, sheet_id, link,
    CASE WHEN t.likeness <= 0.3 AND a.likeness <= 0.3 THEN 'both'
        WHEN t.likeness <= 0.3 THEN 'title' WHEN a.likeness <= 0.3 THEN 'artists' END AS differs,
    t.typed AS typed_title, a.typed AS typed_artists,
    t.recorded AS record_title, a.recorded AS record_artists,
    t.likeness AS title_likeness, a.likeness AS artists_likeness
FROM fields t JOIN fields a USING (row_id, sheet_id, link)
WHERE t.field = 'title' AND a.field = 'artists' AND differs IS NOT NULL
