WITH versions AS (
    SELECT row_id, is_new, [score, album_name, cover_artists, release_year, listened_on, reasons,
        album_artwork, catalog_url, main_artists, genres, styles] AS kept
    FROM (SELECT *, true AS is_new FROM ${update_sheets}
        UNION ALL BY NAME SELECT *, false AS is_new FROM sheet_rows)
), blocks AS (
    SELECT w.sheet_id, is_new, place, if(is_new OR row_no IS NULL, kept, cells) AS cells,
        unnest([1, 2, 5, 6]) AS first_column, unnest([1, 4, 5, 11]) AS last_column
    FROM versions JOIN ${writable_rows} w USING (row_id)
    LEFT JOIN ${newest_pulls} p ON p.sheet_id = w.sheet_id AND row_no = place + 1
), lines AS (
    SELECT * EXCLUDE (cells), array_to_string(list_transform(range(first_column, last_column + 1),
        lambda i: '"' || replace(coalesce(cells[i], ''), '"', '""') || '"'), ',') AS line
    FROM blocks
), runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY sheet_id, first_column ORDER BY place) AS run
    FROM (
        SELECT * EXCLUDE (is_new) FROM lines WHERE is_new
        EXCEPT SELECT * EXCLUDE (is_new) FROM lines WHERE NOT is_new
    )
)
SELECT sheet_id, (place - 1) // 500 + 1 AS batch_no,
    concat(chr(64 + first_column), min(place) + 1, ':', chr(64 + last_column), max(place) + 1)
        AS cell_range,
    count(*) AS row_count, string_agg(line, chr(10) ORDER BY place) AS csv_text
FROM runs
GROUP BY sheet_id, batch_no, first_column, last_column, run
