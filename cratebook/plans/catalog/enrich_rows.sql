WITH store AS ${stored_records}, row_links AS ${canonical_links}
SELECT * FROM ${enriched_cells}
