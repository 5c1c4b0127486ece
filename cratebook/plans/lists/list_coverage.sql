WITH entries AS ${catalog_entries},
followed AS (
    SELECT DISTINCT sheet_id,
        translate(reason, space || '&/', repeat('_', length(space) + 2)) || '.csv' AS file_name
    FROM (SELECT sheet_id, unnest(reasons) AS reason FROM entries), ${white_space}
), owned AS (SELECT sheet_id, link, bool_or(listened) AS heard FROM entries GROUP BY ALL)
SELECT sheet_id, file_name, count(*) AS list_links, count(heard) AS on_sheet,
    count(*) FILTER (heard) AS listened,
    arg_min(link, line_id) FILTER (heard IS NULL) AS next_missing
FROM followed JOIN ${list_links} USING (file_name) LEFT JOIN owned USING (sheet_id, link)
GROUP BY ALL
