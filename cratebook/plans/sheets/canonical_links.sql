SELECT row_id, sheet_id,
    CASE WHEN link LIKE '%/master/%' THEN 'master' WHEN link IS NOT NULL THEN 'release'
        WHEN NOT is_blank THEN 'unknown' ELSE 'blank' END AS kind,
    link, is_strict IS TRUE AS is_strict, is_padded IS TRUE AS is_padded
FROM sheet_rows LEFT JOIN ${url_links} ON url = catalog_url
