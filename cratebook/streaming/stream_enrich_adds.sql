SELECT request_id, sheet_id, link,
    CASE WHEN link IS NULL THEN 'unknown_link' WHEN fetch_id IS NULL THEN 'no_record'
        WHEN defect IS NOT NULL THEN 'bad_record' ELSE 'enriched' END AS outcome,
    link IS NOT NULL AND is_stale IS NOT FALSE AS needs_fetch,
    album_name, cover_artists, main_artists, genres, styles
FROM ${add_entries}
LEFT JOIN ${current_records} USING (link)
LEFT JOIN ${record_cells} USING (link)
