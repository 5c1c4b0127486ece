SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY sheets DESC, link))::INTEGER AS place,
    link, sheets, requests
FROM (
    SELECT requested_at::DATE - back AS window_start, link, count(DISTINCT sheet_id) AS sheets,
        count(DISTINCT request_id) AS requests
    FROM add_requests JOIN ${url_links} ON url = catalog_url, (VALUES (0), (1), (2)) days(back)
    WHERE link IS NOT NULL AND received_at <= requested_at + INTERVAL 24 HOUR
    GROUP BY ALL
)
QUALIFY place <= 10
