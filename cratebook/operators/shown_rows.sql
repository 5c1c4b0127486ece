-- The stored sheet rows as the spreadsheet shows them.
SELECT row_id, sheet_id,
    regexp_replace(coalesce(COLUMNS(* EXCLUDE (row_id, sheet_id)), ''),
        '^=T\("([^\n]*)"\)\z', '\1')
FROM sheet_rows
