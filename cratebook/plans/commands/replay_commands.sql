WITH added AS (
    SELECT DISTINCT a.sheet_id, link, place, requested_at AS added_at
    FROM ${add_entries} a JOIN add_requests USING (request_id)
    WHERE outcome = 'added'
), marks AS (
    SELECT request_id, o.sheet_id, row_id,
        min(place) FILTER (outcome = 'not_found' AND added_at <= requested_at) AS place
    FROM ${mark_outcomes} o
    JOIN mark_requests USING (request_id)
    LEFT JOIN ${url_links} pasted ON url = catalog_url
    LEFT JOIN added ON added.sheet_id = o.sheet_id AND added.link = pasted.link
    GROUP BY ALL
), events AS (
    SELECT sheet_id, 'stored' AS kind FROM sheet_rows
    UNION ALL SELECT sheet_id, 'asked' FROM add_requests
    UNION ALL SELECT sheet_id, 'added' FROM added
    UNION ALL SELECT sheet_id, CASE WHEN row_id IS NOT NULL THEN 'on_stored'
        WHEN place IS NOT NULL THEN 'on_added' ELSE 'refused' END FROM marks
    UNION ALL SELECT sheet_id, 'unrated' FROM added ANTI JOIN marks USING (sheet_id, place)
    UNION ALL SELECT sheet_id, 'unrated' FROM ${checked_rows} ANTI JOIN marks USING (row_id)
        WHERE score = ''
)
SELECT sheet_id, count(*) FILTER (kind = 'stored') AS stored_rows,
    count(*) FILTER (kind = 'added') AS added_rows,
    count(*) FILTER (kind = 'on_stored') AS marks_on_stored,
    count(*) FILTER (kind = 'on_added') AS marks_on_added,
    count(*) FILTER (kind = 'refused') AS marks_refused,
    count(*) FILTER (kind = 'unrated') AS unrated_after
FROM events
GROUP BY sheet_id
