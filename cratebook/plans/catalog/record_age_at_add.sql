WITH fetches AS (
    SELECT link, fetched_at FROM catalog_records JOIN ${url_links} USING (url)
    UNION SELECT link, fetched_at FROM ${checked_responses} WHERE verdict = 'accepted'
), requests AS (
    SELECT DISTINCT request_id, link, requested_at
    FROM add_requests JOIN ${url_links} ON url = catalog_url
    WHERE link IS NOT NULL
)
SELECT request_id, r.link, fetched_at AS last_fetched_at,
    CASE WHEN fetched_at IS NULL THEN 'miss'
        WHEN fetched_at < requested_at - INTERVAL 224 DAY THEN 'stale' ELSE 'hit' END AS state
FROM requests r ASOF LEFT JOIN fetches f ON f.link = r.link AND requested_at >= fetched_at
