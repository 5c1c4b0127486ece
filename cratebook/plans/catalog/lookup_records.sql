WITH store AS ${stored_records}, row_links AS ${canonical_links}
SELECT row_id, link, master_fetch_id, release_fetch_id, cover_url FROM ${row_records}
