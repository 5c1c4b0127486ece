WITH attempts AS (SELECT DISTINCT * FROM image_downloads WHERE override_key IS NOT NULL),
images AS (SELECT DISTINCT image_url FROM attempts)
SELECT download_id, override_key AS item_key,
    CASE WHEN map.item_key IS NULL THEN 'unknown_key'
        WHEN (http_status BETWEEN 200 AND 299) IS NOT TRUE THEN 'download_failed'
        WHEN image.content_type IS NULL THEN 'bad_extension' ELSE 'applied' END AS outcome,
    map.object_key AS old_object_key,
    if(outcome = 'applied', override_key, NULL) AS object_key,
    if(outcome = 'applied', image.content_type, NULL) AS content_type,
    outcome = 'applied' AND row_number() OVER (PARTITION BY override_key, outcome
        ORDER BY downloaded_at DESC, download_id DESC) = 1 AS is_final
FROM attempts
JOIN ${image_objects} image USING (image_url)
LEFT JOIN artwork_map map ON map.item_key = override_key
