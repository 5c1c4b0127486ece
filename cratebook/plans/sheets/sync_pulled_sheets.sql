SELECT sheet_id, pulled_at,
    CASE WHEN list(row_no ORDER BY row_no) <> range(1, count(*) + 1) THEN 'incomplete'
        WHEN bool_or(row_no <> 1 AND width > 11) THEN 'too_wide' ELSE 'synced' END AS outcome,
    (SELECT count(*) FROM sheet_rows s WHERE s.sheet_id = p.sheet_id) AS stored_rows,
    count(*) FILTER (row_no <> 1) AS pulled_rows
FROM ${newest_pulls} p
GROUP BY sheet_id, pulled_at
