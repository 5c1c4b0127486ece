SELECT reason, translate(reason, space || '&/', repeat('_', length(space) + 2)) AS slug,
    count(*) OVER (PARTITION BY slug) AS reasons_in_slug, entries
FROM (
    SELECT reason, count(DISTINCT row_id) AS entries
    FROM (SELECT row_id, unnest(reasons) AS reason FROM ${catalog_entries})
    GROUP BY reason
), ${white_space}
QUALIFY reasons_in_slug > 1
