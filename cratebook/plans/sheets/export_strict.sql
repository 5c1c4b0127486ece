SELECT sheet_id, if(count(code) > 0, 'failed', 'exported') AS outcome, count(*) AS total_rows,
    count(code) AS rejected_rows, if(count(code) > 0, 0, count(*)) AS exported_rows,
    min(row_id) FILTER (code IS NOT NULL) AS first_row_id,
    arg_min(code, row_id) FILTER (code IS NOT NULL) AS first_code
FROM ${checked_rows}
GROUP BY sheet_id
