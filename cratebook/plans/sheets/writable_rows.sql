-- The stored rows that may be written back, with their place.
SELECT row_id, sheet_id, place FROM (
    SELECT *, row_number() OVER (PARTITION BY sheet_id ORDER BY row_id) AS place FROM sheet_rows
) ANTI JOIN (FROM ${align_pulls} WHERE state <> 'same' OR NOT same_length) USING (row_id)
ANTI JOIN ${misaligned_sheets} USING (sheet_id)
