WITH loaded AS (SELECT * FROM ${load_list_files} WHERE outcome = 'loaded'),
urls AS (SELECT DISTINCT catalog_url AS url FROM loaded),
raw_rows AS (
    SELECT line_id AS row_id, 0 AS sheet_id, '' AS score, '' AS listened_on,
        * EXCLUDE (line_id, file_name, outcome)
    FROM loaded
), offers AS (
    SELECT f.sheet_id, link, min(line_id) AS line_id,
        list_sort(list_distinct(flatten(list(reason_parts)))) AS offered
    FROM ${list_coverage} f JOIN loaded USING (file_name)
    JOIN ${links_of_urls} ON url = loaded.catalog_url
    JOIN ${checked_cells} ON row_id = line_id
    WHERE link IS NOT NULL
    GROUP BY ALL
), stored AS (
    SELECT sheet_id, link, row_id, reason_parts AS own,
        row_number() OVER (PARTITION BY sheet_id ORDER BY row_id) AS place
    FROM ${checked_rows}
), compared AS (
    SELECT *, [reason FOR reason IN offered IF NOT list_contains(coalesce(own, []), reason)] AS gained
    FROM offers
    LEFT JOIN (SELECT DISTINCT ON (sheet_id, link) * FROM stored ORDER BY row_id) USING (sheet_id, link)
    JOIN (SELECT sheet_id, count(*) AS size FROM stored GROUP BY ALL) USING (sheet_id)
)
SELECT sheet_id, link, if(row_id IS NULL, 'appended', 'tagged') AS outcome, row_id, line_id,
    coalesce(place, size + row_number() OVER (PARTITION BY sheet_id, row_id ORDER BY line_id)) AS place,
    coalesce(array_to_string(coalesce(own, []) || gained, '; '), '') AS reasons
FROM compared WHERE row_id IS NULL OR len(gained) > 0
