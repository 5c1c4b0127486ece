SELECT dump_id, entry_no::INTEGER AS entry_no, sheet_id, exported_at,
    unnest(from_json(entry, '{
        "score": "DOUBLE", "note": "VARCHAR", "listened_on": "DATE", "album_name": "VARCHAR",
        "cover_artists": "VARCHAR", "release_year": "INTEGER", "album_artwork_url": "VARCHAR",
        "catalog_url": "VARCHAR", "reasons": ["VARCHAR"], "genres": ["VARCHAR"],
        "styles": ["VARCHAR"], "main_artists": ["BIGINT"]}'))
FROM (
    SELECT dump_id, sheet_id, exported_at, unnest(entries) AS entry,
        generate_subscripts(entries, 1) AS entry_no
    FROM ${valid_dumps}
)
