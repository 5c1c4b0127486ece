-- The object key and content type for each row of `images`, which the enclosing query defines.
SELECT image_url,
    lower(replace(regexp_replace(trim(path, space), '[^A-Za-z0-9 .]', '', 'g'), ' ', '_'))
        AS object_key,
    CASE WHEN path LIKE '%.jpg' OR path LIKE '%.jpeg' THEN 'image/jpg'
        WHEN path LIKE '%.png' THEN 'image/png' END AS content_type
FROM (
    SELECT image_url, space,
        regexp_replace(regexp_replace(regexp_replace(trim(image_url, space), '(?s)[?#].*', ''),
            '^[A-Za-z][A-Za-z0-9+.-]*:', ''), '^//[^/]*', '') AS path
    FROM images, ${white_space}
)
