-- Every stored sheet row with its values, parts, reject code and link.
WITH raw_rows AS (SELECT * FROM sheet_rows)
SELECT checked.*, link
FROM ${checked_cells} checked JOIN ${canonical_links} USING (row_id)
