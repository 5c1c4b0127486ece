WITH requests AS (
    SELECT DISTINCT request_id, a.sheet_id, link, requested_at
    FROM ${add_entries} a JOIN add_requests USING (request_id)
    WHERE link IS NOT NULL
), stored AS (
    SELECT sheet_id, link, min(row_id) AS first_row_id FROM ${canonical_links} GROUP BY ALL
)
SELECT request_id, sheet_id, link, if(first_row_id IS NULL, 'earlier_request', 'on_sheet') AS cause,
    first_row_id,
    if(first_row_id IS NULL, first(request_id) OVER (
        PARTITION BY sheet_id, link ORDER BY requested_at, request_id), NULL) AS first_request_id
FROM requests LEFT JOIN stored USING (sheet_id, link)
QUALIFY first_request_id IS DISTINCT FROM request_id
