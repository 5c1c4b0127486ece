-- The enriched rows with item key and stored cover. The enclosing query defines `store` and
-- `row_links`.
WITH keyed AS (
    SELECT * EXCLUDE (space), lower(replace(regexp_replace(trim(
        album_name || ' ' || cover_artists || ' ' || release_year
            || if(trim(catalog_url, space) = '', '', ' ' || string_split(catalog_url, '/')[-1]),
        space), '[^A-Za-z0-9 ]', '', 'g'), ' ', '_')) AS item_key
    FROM ${enriched_cells}, ${white_space}
)
SELECT keyed.*,
    CASE WHEN NOT starts_with(album_artwork, '=IMAGE(') THEN 'no_formula'
        WHEN map.item_key IS NULL THEN 'unmapped'
        WHEN missing OR object_key IS NULL THEN 'missing'
        ELSE 'proxied' END AS cover_state,
    if(cover_state = 'proxied', '=IMAGE("https://covers.example/' || object_key || '")',
        album_artwork) AS cover_cell
FROM keyed LEFT JOIN artwork_map map ON map.item_key = keyed.item_key
