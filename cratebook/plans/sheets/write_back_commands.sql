WITH added AS (
    SELECT DISTINCT a.*, requested_at AS added_at
    FROM ${add_entries} a JOIN add_requests USING (request_id)
    WHERE outcome = 'added' AND a.sheet_id NOT IN ${misaligned_sheets}
), marks AS (
    SELECT o.request_id, o.sheet_id, requested_at, score,
        nullif(coalesce(date_text, requested_at::DATE::VARCHAR), 'no-edit') AS day,
        coalesce(min(w.place),
            min(added.place) FILTER (o.outcome = 'not_found' AND added_at <= requested_at)) AS place
    FROM ${mark_outcomes} o
    JOIN mark_requests USING (request_id)
    LEFT JOIN ${writable_rows} w USING (row_id)
    LEFT JOIN ${url_links} pasted ON url = catalog_url
    LEFT JOIN added ON added.sheet_id = o.sheet_id AND added.link = pasted.link
    GROUP BY ALL
), cells AS (
    SELECT sheet_id, place, 'F' AS letter, NULL::DOUBLE AS cell_number, reasons AS cell_text,
        request_id FROM added
    UNION ALL SELECT sheet_id, place, 'H', NULL, link, request_id FROM added
    UNION ALL (SELECT DISTINCT ON (sheet_id, place) sheet_id, place, 'A', score, NULL, request_id
        FROM marks ORDER BY requested_at DESC, request_id DESC)
    UNION ALL (SELECT DISTINCT ON (sheet_id, place) sheet_id, place, 'E', NULL, day, request_id
        FROM marks WHERE day IS NOT NULL ORDER BY requested_at DESC, request_id DESC)
)
SELECT sheet_id, concat('Music!', letter, place + 1) AS cell_range, place + 1 AS row_no,
    cell_number, cell_text, request_id
FROM cells WHERE place IS NOT NULL
