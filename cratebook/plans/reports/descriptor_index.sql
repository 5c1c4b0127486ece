SELECT field, tag, count(*) AS entries, count(*) FILTER (heard) AS listened,
    count(DISTINCT sheet_id) AS sheets, min(row_id) AS first_row_id
FROM (
    SELECT row_id, sheet_id, listened AS heard, field, unnest(list_distinct(tags)) AS tag
    FROM ${catalog_entries} UNPIVOT (tags FOR field IN (reasons, genres, styles))
)
GROUP BY ALL
