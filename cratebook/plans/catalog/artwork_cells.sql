WITH store AS ${stored_records}, row_links AS ${canonical_links}
SELECT row_id, item_key, cover_state AS state, cover_cell AS album_artwork FROM ${covered_cells}
