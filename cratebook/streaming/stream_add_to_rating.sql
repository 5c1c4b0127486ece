WITH adds AS (FROM add_requests JOIN ${url_links} ON url = catalog_url WHERE link IS NOT NULL),
marks AS (FROM mark_requests JOIN ${url_links} ON url = catalog_url WHERE score BETWEEN 0 AND 10)
SELECT a.request_id, a.sheet_id, a.link, m.request_id AS mark_request_id, score,
    (epoch_us(m.requested_at) - epoch_us(a.requested_at)) // 1000000 AS wait_seconds
FROM adds a LEFT JOIN marks m ON m.sheet_id = a.sheet_id AND m.link = a.link
    AND m.requested_at BETWEEN a.requested_at AND a.requested_at + INTERVAL 7 DAY
QUALIFY row_number() OVER (PARTITION BY a.request_id ORDER BY m.requested_at, m.request_id) = 1
