SELECT sheet_id, coalesce(code, 'good') AS verdict, count(*) AS entries,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM ${checked_rows}
GROUP BY ALL
