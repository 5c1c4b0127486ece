WITH favourites AS (
    SELECT DISTINCT sheet_id, unnest(main_artists) AS artist_id
    FROM ${catalog_entries}
    WHERE score BETWEEN 9 AND 10
), candidates AS (
    SELECT sheet_id, link, year AS release_year, min(artist_id) AS artist_id
    FROM favourites
    JOIN ${artist_credits} USING (artist_id)
    JOIN ${stored_records} USING (link)
    SEMI JOIN ${record_cells} USING (link)
    ANTI JOIN ${canonical_links} USING (sheet_id, link)
    WHERE link LIKE '%/master/%'
    GROUP BY ALL
)
SELECT sheet_id,
    (row_number() OVER (PARTITION BY sheet_id ORDER BY release_year DESC NULLS LAST, link))::INTEGER
        AS place,
    link, release_year, artist_id
FROM candidates
QUALIFY place <= 10
