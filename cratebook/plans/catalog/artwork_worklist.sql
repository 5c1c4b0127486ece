WITH waiting AS (
    SELECT item_key, count(*) AS waiting_rows,
        trim(trim(regexp_extract(arg_min(trim(album_artwork, space), row_id),
            '(?s)^=IMAGE\((.*).\z', 1), '"'), '''') AS image_url
    FROM ${artwork_cells}, ${white_space}
    WHERE state = 'unmapped'
    GROUP BY item_key
), images AS (SELECT DISTINCT image_url FROM waiting)
SELECT item_key, image_url, object_key, content_type, waiting_rows
FROM waiting JOIN ${image_objects} USING (image_url)
