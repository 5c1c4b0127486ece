WITH store AS ${stored_records}, row_links AS (
    SELECT row_id, pasted.sheet_id, coalesce(resolved_link, pasted.link) AS link
    FROM ${canonical_links} pasted LEFT JOIN ${resolve_to_master} USING (row_id)
)
SELECT * FROM ${updated_cells}
