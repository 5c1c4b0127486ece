SELECT row_id, sheet_id, link, removed_rows,
    coalesce(array_to_string(list_filter(mentions,
        lambda reason, i: list_position(mentions, reason) = i), '; '), '') AS reasons,
    score, listened_on, if(score IS NULL, note, NULL) AS note
FROM (
    SELECT min(e.row_id) AS row_id, sheet_id, link, count(*) - 1 AS removed_rows,
        flatten(list(reasons ORDER BY e.row_id)) AS mentions,
        first(e.score ORDER BY e.listened_on DESC, e.row_id) FILTER (listened) AS score,
        max(e.listened_on) AS listened_on,
        first(e.note ORDER BY e.row_id) FILTER (dropped) AS note
    FROM ${catalog_entries} e
    WHERE link IS NOT NULL
    GROUP BY sheet_id, link
)
WHERE removed_rows > 0
