-- Every sheet row as the update writes it. The enclosing query defines `store` and `row_links`.
WITH stops AS (
    SELECT sheet_id, min(row_id) AS stop_row_id
    FROM (
        SELECT * FROM row_links WHERE link IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY sheet_id, link ORDER BY row_id) > 1
    )
    GROUP BY sheet_id
), compared AS (
    SELECT row_id, s.sheet_id, s.score, s.listened_on,
        CASE WHEN row_id = stop_row_id THEN 'stop_row'
            WHEN row_id > stop_row_id THEN 'untouched' ELSE 'processed' END AS state,
        list_transform([s.album_name, s.cover_artists, s.release_year, s.reasons, s.album_artwork,
            s.catalog_url, s.main_artists, s.genres, s.styles], lambda cell: coalesce(cell, ''))
            AS stored,
        if(state = 'untouched', stored, [n.album_name, n.cover_artists, n.release_year, n.reasons,
            n.cover_cell, n.catalog_url, n.main_artists, n.genres, n.styles]) AS written
    FROM sheet_rows s
    JOIN ${covered_cells} n USING (row_id)
    LEFT JOIN stops ON stops.sheet_id = s.sheet_id
)
SELECT row_id, sheet_id, state,
    len(list_filter(range(1, 10), lambda i: stored[i] <> written[i]))::INTEGER AS changed_cells,
    coalesce(score, '') AS score, written[1] AS album_name, written[2] AS cover_artists,
    written[3] AS release_year, coalesce(listened_on, '') AS listened_on, written[4] AS reasons,
    written[5] AS album_artwork, written[6] AS catalog_url, written[7] AS main_artists,
    written[8] AS genres, written[9] AS styles
FROM compared
