WITH resolved AS (
    SELECT DISTINCT request_id, sheet_id, requested_at, nullif(trim(reason, space), '') AS reason,
        coalesce(if(link LIKE '%/release/%', 'https://www.catalog.example/master/' || master_id,
            NULL), link) AS link
    FROM add_requests
    LEFT JOIN ${url_links} ON url = catalog_url
    LEFT JOIN ${stored_records} USING (link), ${white_space}
)
SELECT request_id, sheet_id, 'added' AS outcome, link, coalesce(reason, 'Manual') AS reasons,
    (SELECT count(*) FROM sheet_rows s WHERE s.sheet_id = resolved.sheet_id)
        + row_number() OVER (PARTITION BY sheet_id ORDER BY requested_at, request_id) AS place
FROM resolved WHERE link IS NOT NULL
UNION ALL
SELECT request_id, sheet_id, 'unknown_link', NULL, NULL, NULL FROM resolved WHERE link IS NULL
