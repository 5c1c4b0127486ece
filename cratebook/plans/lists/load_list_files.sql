WITH decoded AS (
    SELECT line_id, file_name, trim(coalesce(line_text, ''), space) = '' AS is_blank,
        if(regexp_full_match(line_text, '"([^"]|"")*"(,"([^"]|"")*"){7}\r?'),
            list_transform(regexp_extract_all(line_text, '"((?:[^"]|"")*)"', 1),
                lambda cell: replace(cell, '""', '"')), NULL) AS cells
    FROM list_lines, ${white_space}
)
SELECT line_id, file_name,
    CASE WHEN is_blank THEN 'blank' WHEN cells IS NULL THEN 'malformed'
        WHEN line_id > min(line_id) OVER (PARTITION BY file_name, cells) THEN 'repeat'
        ELSE 'loaded' END AS outcome,
    cells[1] AS album_name, cells[2] AS cover_artists, cells[3] AS release_year,
    cells[4] AS reasons, cells[5] AS catalog_url, cells[6] AS main_artists, cells[7] AS genres,
    cells[8] AS styles
FROM decoded
