SELECT shown.sheet_id,
    (row_number() OVER (PARTITION BY shown.sheet_id ORDER BY row_id))::INTEGER AS place,
    row_id, shown.album_name, shown.cover_artists, shown.release_year
FROM ${shown_rows} shown JOIN ${checked_rows} checked USING (row_id)
WHERE checked.score = ''
QUALIFY place <= 10
