SELECT sheet_id, row_number() OVER (PARTITION BY sheet_id ORDER BY row_id) - 1 AS pick_no, row_id,
    concat_ws('|', pick_no, album_name, cover_artists, release_year) AS tag
FROM ${catalog_entries}
