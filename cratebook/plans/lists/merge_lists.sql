WITH loaded AS (SELECT * FROM ${load_list_files} WHERE outcome = 'loaded'),
urls AS (SELECT DISTINCT catalog_url AS url FROM loaded),
raw_rows AS (
    SELECT line_id AS row_id, 0 AS sheet_id, '' AS score, '' AS listened_on,
        * EXCLUDE (line_id, file_name, outcome)
    FROM loaded
)
SELECT min(line_id) AS first_line_id, row_number() OVER (ORDER BY min(line_id)) AS place, link,
    arg_min(v.album_name, line_id) AS album_name,
    arg_min(v.cover_artists, line_id) AS cover_artists,
    arg_min(v.release_year, line_id) AS release_year,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(reason_parts)))), '; '), '')
        AS reasons,
    count(DISTINCT file_name) AS files
FROM loaded
JOIN ${links_of_urls} ON url = loaded.catalog_url
JOIN ${checked_cells} v ON row_id = line_id
GROUP BY link, if(link IS NULL, [v.album_name, v.cover_artists, v.release_year], NULL)
