SELECT sheet_id, row_no, pulled_at, width, if(width > 11, 'too_many_cells', 'loaded') AS outcome,
    shown[1] AS score, shown[2] AS album_name, shown[3] AS cover_artists, shown[4] AS release_year,
    shown[5] AS listened_on, shown[6] AS reasons, shown[7] AS album_artwork,
    shown[8] AS catalog_url, shown[9] AS main_artists, shown[10] AS genres, shown[11] AS styles
FROM (
    SELECT *, if(width > 11, NULL, list_transform(range(1, 12), lambda i:
        regexp_replace(if(i <= width, coalesce(cells[i], ''), ''), '^=T\("([^\n]*)"\)\z', '\1')))
        AS shown
    FROM ${newest_pulls}
)
WHERE row_no <> 1
