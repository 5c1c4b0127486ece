SELECT sheet_id, (row_number() OVER (PARTITION BY sheet_id ORDER BY row_id))::INTEGER AS place,
    row_id, score, album_name || ' - ' || cover_artists AS caption
FROM ${catalog_entries}
WHERE score >= 9
QUALIFY place <= 5
