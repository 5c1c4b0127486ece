-- The newest fetch of every link, with its record's fields.
SELECT link, fetch_id, fetched_at, count(*) OVER (PARTITION BY link) AS versions, metadata.*
FROM catalog_records JOIN ${url_links} USING (url)
WHERE link IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY link ORDER BY fetched_at DESC, fetch_id DESC) = 1
