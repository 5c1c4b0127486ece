-- The slices that each row of `raw_rows`, which the enclosing query defines, is published in.
WITH published AS (
    SELECT * FROM ${checked_cells} QUALIFY count(code) OVER (PARTITION BY sheet_id) = 0
)
SELECT 'all' AS slice_name, row_id, sheet_id FROM published
UNION
SELECT 'reasons/' || translate(reason, space || '&/', repeat('_', length(space) + 2)),
    row_id, sheet_id
FROM (SELECT *, unnest(reason_parts) AS reason FROM published), ${white_space}
