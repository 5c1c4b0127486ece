-- Every sheet row after enrichment. The enclosing query defines `store` and `row_links`.
WITH judged AS (
    SELECT row_id, r.link,
        CASE WHEN pasted.kind = 'blank' THEN 'unlinked'
            WHEN r.link IS NULL THEN 'unknown_link'
            WHEN record.link IS NULL THEN 'no_record'
            WHEN defect IS NOT NULL THEN 'bad_record'
            ELSE 'enriched' END AS outcome,
        if(outcome = 'enriched', record, NULL) AS filled
    FROM row_links r
    JOIN ${canonical_links} pasted USING (row_id)
    LEFT JOIN ${described_records} record ON record.link = r.link
)
SELECT row_id, s.sheet_id, outcome,
    coalesce(filled.album_name, s.album_name, '') AS album_name,
    coalesce(filled.cover_artists, s.cover_artists, '') AS cover_artists,
    coalesce(if(outcome = 'enriched' AND code IS NULL, year(release_date)::VARCHAR, NULL),
        s.release_year, '') AS release_year,
    coalesce(if(outcome IN ('enriched', 'unlinked'), array_to_string(reason_parts, '; '),
        s.reasons), '') AS reasons,
    coalesce(if(outcome = 'enriched' AND code IS NULL, '=IMAGE("' || cover_url || '")', NULL),
        s.album_artwork, '') AS album_artwork,
    coalesce(filled.link, s.catalog_url, '') AS catalog_url,
    coalesce(filled.main_artists, s.main_artists, '') AS main_artists,
    coalesce(filled.genres, if(outcome = 'unlinked', array_to_string(genre_parts, '; '), s.genres),
        '') AS genres,
    coalesce(filled.styles, if(outcome = 'unlinked', array_to_string(style_parts, '; '), s.styles),
        '') AS styles
FROM sheet_rows s
JOIN judged USING (row_id)
JOIN ${checked_rows} USING (row_id)
LEFT JOIN ${row_records} USING (row_id)
