WITH store AS ${refreshed_records}, row_links AS ${canonical_links}
SELECT row_id, later.sheet_id, earlier.outcome AS old_outcome, later.outcome AS new_outcome,
    later.* EXCLUDE (row_id, sheet_id, outcome)
FROM ${enriched_cells} later JOIN ${enrich_rows} earlier USING (row_id)
WHERE later <> earlier
