WITH failed AS (
    SELECT item_key, 'missing' AS cause FROM artwork_map WHERE missing
    UNION ALL
    SELECT item_key, 'refused' FROM ${artwork_worklist} ANTI JOIN ${proxy_artwork} USING (item_key)
    WHERE content_type IS NOT NULL AND image_url IN (
        SELECT image_url FROM image_downloads
        WHERE override_key IS NULL AND http_status >= 400 AND http_status <> 429
    )
), offered AS (
    SELECT DISTINCT override_key AS item_key, * FROM image_downloads
), images AS (
    SELECT DISTINCT image_url FROM offered
), winners AS (
    SELECT DISTINCT ON (item_key) item_key, download_id, object_key, content_type
    FROM offered JOIN ${image_objects} USING (image_url)
    WHERE http_status BETWEEN 200 AND 299 AND content_type IS NOT NULL
    ORDER BY downloaded_at, download_id
)
SELECT item_key, cause, (SELECT count(*) FROM offered o WHERE o.item_key = failed.item_key) AS offers,
    if(download_id IS NULL, 'waiting', 'replaced') AS outcome, download_id, object_key, content_type
FROM failed LEFT JOIN winners USING (item_key)
