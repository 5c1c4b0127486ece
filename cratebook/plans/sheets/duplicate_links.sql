SELECT *, row_id = min(row_id) OVER (PARTITION BY sheet_id) AS is_stop_row
FROM (
    SELECT row_id, sheet_id, link, min(row_id) OVER entry AS first_row_id,
        row_number() OVER entry AS occurrence
    FROM ${canonical_links}
    WHERE link IS NOT NULL
    WINDOW entry AS (PARTITION BY sheet_id, link ORDER BY row_id)
)
WHERE occurrence > 1
