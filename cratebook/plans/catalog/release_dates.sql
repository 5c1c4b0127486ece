WITH store AS ${stored_records}, row_links AS ${canonical_links}
SELECT row_id, release_date, origin FROM ${row_records} WHERE sheet_year IS NOT NULL
