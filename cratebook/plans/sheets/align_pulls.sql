WITH stored AS (
    SELECT sheet_id, row_number() OVER (PARTITION BY sheet_id ORDER BY row_id) AS place, row_id,
        [score, album_name, cover_artists, release_year, listened_on, reasons, album_artwork,
            catalog_url, main_artists, genres, styles] AS stored_values
    FROM ${checked_rows}
    WHERE sheet_id IN (SELECT sheet_id FROM sheet_pulls)
), pulled AS (
    SELECT sheet_id, row_no::BIGINT - 1 AS place, width, list_transform(range(1, 12), lambda i:
        trim(regexp_replace(coalesce(cells[i], ''), '^=T\("([^\n]*)"\)\z', '\1'), space))
        AS pulled_values
    FROM ${newest_pulls}, ${white_space}
    WHERE row_no <> 1
)
SELECT sheet_id, place, row_id,
    CASE WHEN width IS NULL THEN 'stored_only' WHEN row_id IS NULL THEN 'pulled_only'
        WHEN width > 11 THEN 'too_wide' WHEN stored_values <> pulled_values THEN 'changed'
        ELSE 'same' END AS state,
    if(state = 'changed', array_to_string(list_filter(
        ['score', 'album_name', 'cover_artists', 'release_year', 'listened_on', 'reasons',
            'album_artwork', 'catalog_url', 'main_artists', 'genres', 'styles'],
        lambda name, i: stored_values[i] <> pulled_values[i]), ','), NULL) AS changed_fields,
    count(row_id) OVER (PARTITION BY sheet_id) = count(width) OVER (PARTITION BY sheet_id)
        AS same_length
FROM stored FULL JOIN pulled USING (sheet_id, place)
