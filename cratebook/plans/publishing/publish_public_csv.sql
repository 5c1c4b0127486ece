WITH raw_rows AS (SELECT * FROM sheet_rows)
SELECT row_id, sheet_id, array_to_string(list_transform(
    ['', album_name, cover_artists, release_year, '', reasons, album_artwork, catalog_url,
        main_artists, genres, styles],
    lambda cell: '"' || replace(cell, '"', '""') || '"'), ',') AS csv_line
FROM ${public_rows} JOIN ${shown_rows} USING (row_id, sheet_id)
