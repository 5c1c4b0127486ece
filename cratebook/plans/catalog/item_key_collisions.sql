WITH store AS ${stored_records}, row_links AS ${canonical_links}
SELECT item_key,
    count(DISTINCT if(link IS NOT NULL, [link],
        [trim(album_name, space), trim(cover_artists, space), trim(release_year, space)]))
        AS identities,
    count(*) AS entries, min(row_id) AS first_row_id,
    item_key IN (SELECT item_key FROM artwork_map) AS in_map
FROM ${covered_cells} JOIN row_links USING (row_id), ${white_space}
GROUP BY item_key
HAVING identities > 1
