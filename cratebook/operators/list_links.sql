-- Each list's distinct links, with their first line.
WITH loaded AS (SELECT * FROM ${load_list_files} WHERE outcome = 'loaded'),
urls AS (SELECT DISTINCT catalog_url AS url FROM loaded)
SELECT file_name, link, min(line_id) AS line_id
FROM loaded JOIN ${links_of_urls} ON url = catalog_url
WHERE link IS NOT NULL
GROUP BY ALL
