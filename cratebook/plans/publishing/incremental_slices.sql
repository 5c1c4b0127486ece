WITH added AS (
    SELECT (SELECT coalesce(max(row_id), 0) FROM sheet_rows)
            + row_number() OVER (ORDER BY request_id) AS row_id,
        sheet_id, link AS catalog_url, reasons
    FROM ${add_entries}
    WHERE outcome = 'added'
), raw_rows AS (FROM sheet_rows UNION ALL BY NAME FROM added)
SELECT slice_name,
    CASE rows_before WHEN 0 THEN 'created' WHEN rows_after THEN 'kept' ELSE 'updated' END
        AS outcome,
    rows_before, rows_after
FROM (
    SELECT slice_name, count(*) FILTER (row_id NOT IN (SELECT row_id FROM added)) AS rows_before,
        count(*) AS rows_after
    FROM ${slice_members}
    GROUP BY slice_name
)
