SELECT row_id, sheet_id, link,
    coalesce(if(kind = 'release', 'https://www.catalog.example/master/' || master_id, NULL), link)
        AS resolved_link,
    CASE WHEN fetch_id IS NULL THEN 'no_record' WHEN master_id IS NULL THEN 'no_master'
        ELSE 'resolved' END AS outcome,
    count(DISTINCT link) OVER (PARTITION BY sheet_id, resolved_link) > 1 AS becomes_duplicate
FROM ${canonical_links} LEFT JOIN ${stored_records} USING (link)
QUALIFY kind = 'release'
