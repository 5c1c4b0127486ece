-- The good rows, typed, with their link.
SELECT row_id, sheet_id, number AS score,
    if(checked.score IN ('cant find', 'nope'), checked.score, NULL) AS note,
    if(serial < 60, DATE '1899-12-31', DATE '1899-12-30') + serial AS listened_on,
    album_name, cover_artists, coalesce(year, 1) AS release_year,
    trim(trim(regexp_extract(album_artwork, '(?s)^=IMAGE\((.*).\z', 1), '"'), '''')
        AS album_artwork_url,
    nullif(catalog_url, '') AS catalog_url,
    reason_parts AS reasons, genre_parts AS genres, style_parts AS styles, ids AS main_artists,
    note IS NOT NULL AS dropped, number IS NOT NULL AS listened, link
FROM ${checked_rows} checked
WHERE code IS NULL
