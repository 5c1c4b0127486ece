-- The dumps that are one JSON array of sound entries, with those as a list.
WITH arrays AS (
    SELECT dump_id, sheet_id, exported_at,
        if(try(json_type(json_text)) = 'ARRAY', json_text, NULL)::JSON::JSON[] AS entries
    FROM dump_files
)
SELECT * FROM arrays
WHERE len(entries) = len(list_filter(entries, lambda e:
    json_type(e, 'score') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(e, 'note') IN ('NULL', 'VARCHAR')
    AND json_type(e, 'catalog_url') IN ('NULL', 'VARCHAR')
    AND (json_type(e, 'listened_on') = 'NULL'
        OR regexp_full_match(e ->> 'listened_on', '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_cast(e ->> 'listened_on' AS DATE) >= DATE '0001-01-01')
    AND json_type(e, 'release_year') LIKE '%BIGINT'
    AND try_cast(e ->> 'release_year' AS INTEGER) IS NOT NULL
    AND json_type(e, ['album_name', 'cover_artists', 'album_artwork_url'])
        = ['VARCHAR', 'VARCHAR', 'VARCHAR']
    AND json_type(e, ['reasons', 'genres', 'styles', 'main_artists'])
        = ['ARRAY', 'ARRAY', 'ARRAY', 'ARRAY']
    AND list_has_all(['VARCHAR'], json_type(e, '$.reasons[*]') || json_type(e, '$.genres[*]')
        || json_type(e, '$.styles[*]'))
    AND list_has_all(['BIGINT', 'UBIGINT'], json_type(e, '$.main_artists[*]'))))
