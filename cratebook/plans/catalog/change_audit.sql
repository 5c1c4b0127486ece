WITH cells AS (
    FROM (
        SELECT *, true AS is_new FROM ${update_sheets}
        UNION ALL BY NAME SELECT *, false AS is_new FROM sheet_rows
    ) UNPIVOT (cell FOR field IN (album_name, cover_artists, release_year, reasons, catalog_url,
        main_artists, genres, styles))
)
SELECT row_id, field, sheet_id, coalesce(any_value(cell) FILTER (NOT is_new), '') AS old_text,
    any_value(cell) FILTER (is_new) AS new_text
FROM cells
GROUP BY ALL
HAVING old_text <> new_text
