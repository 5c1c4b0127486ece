WITH linked AS (SELECT sheet_id, link FROM ${canonical_links} WHERE link IS NOT NULL),
needs AS (
    SELECT sheet_id, link, true AS direct FROM linked
    UNION ALL
    SELECT sheet_id, 'https://www.catalog.example/release/' || main_release, false
    FROM linked JOIN ${stored_records} USING (link)
    WHERE link LIKE '%/master/%' AND main_release IS NOT NULL
)
SELECT link, if(is_stale, 'stale', 'absent') AS need, fetched_at,
    count(*) FILTER (direct) AS direct_rows, count(*) FILTER (NOT direct) AS indirect_rows,
    count(DISTINCT sheet_id) AS sheets
FROM needs LEFT JOIN ${current_records} USING (link)
WHERE is_stale IS NOT FALSE
GROUP BY ALL
