SELECT item_key, object_key, missing, NULL AS content_type, 'kept' AS outcome FROM artwork_map
UNION ALL
SELECT item_key, object_key, false, content_type, 'inserted'
FROM ${artwork_worklist}
WHERE content_type IS NOT NULL AND image_url IN (
    SELECT image_url FROM image_downloads
    WHERE override_key IS NULL AND http_status BETWEEN 200 AND 299
)
