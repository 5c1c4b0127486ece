SELECT sheet_id, pulled_at, count(*) FILTER (outcome = 'loaded') AS loaded_rows,
    count(*) FILTER (outcome = 'too_many_cells') AS wide_rows,
    count(*) FILTER (trim(score, space) = '') AS unrated_rows,
    min(row_no) FILTER (trim(score, space) = '') AS next_row_no
FROM (SELECT sheet_id, max(pulled_at) AS pulled_at FROM sheet_pulls GROUP BY sheet_id)
LEFT JOIN ${ingest_sheet_pulls} USING (sheet_id, pulled_at), ${white_space}
GROUP BY ALL
