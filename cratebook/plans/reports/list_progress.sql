SELECT sheet_id, reason, count(*) AS entries, count(score) AS listened, count(note) AS dropped,
    count(*) - count(score) - count(note) AS pending,
    (count(score) + count(note)) / count(*) AS done_share,
    avg(score) FILTER (score BETWEEN 0 AND 10) AS mean_score,
    min(row_id) FILTER (score IS NULL AND note IS NULL) AS next_row_id
FROM (SELECT *, unnest(list_distinct(reasons)) AS reason FROM ${catalog_entries})
GROUP BY ALL
