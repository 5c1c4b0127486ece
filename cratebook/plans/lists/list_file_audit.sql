WITH loaded AS (SELECT * FROM ${load_list_files} WHERE outcome = 'loaded'),
urls AS (SELECT DISTINCT catalog_url AS url FROM loaded),
raw_rows AS (
    SELECT line_id AS row_id, 0 AS sheet_id, '' AS score, '' AS listened_on,
        * EXCLUDE (line_id, file_name, outcome)
    FROM loaded
), given AS (
    SELECT line_id, link, unnest(reason_parts) AS reason
    FROM loaded
    JOIN ${links_of_urls} ON url = loaded.catalog_url
    JOIN ${checked_cells} ON row_id = line_id
    WHERE link IS NOT NULL
), claimed AS (
    SELECT DISTINCT link,
        translate(reason, space || '&/', repeat('_', length(space) + 2)) || '.csv' AS file_name
    FROM given, ${white_space}
), held AS ${list_links},
missing AS (FROM claimed ANTI JOIN held USING (file_name, link)),
stray AS (FROM held ANTI JOIN claimed USING (file_name, link))
SELECT file_name, count(*) FILTER (outcome = 'loaded') AS loaded_lines,
    count(*) FILTER (outcome = 'loaded' AND link IS NULL) AS unlinked_lines,
    count(*) FILTER (outcome = 'repeat') AS repeated_lines,
    count(*) FILTER (outcome = 'malformed') AS malformed_lines,
    (SELECT count(*) FROM missing WHERE missing.file_name = lines.file_name) AS missing_links,
    (SELECT count(*) FROM stray WHERE stray.file_name = lines.file_name) AS stray_links
FROM ${load_list_files} lines LEFT JOIN ${links_of_urls} ON url = catalog_url
GROUP BY file_name
