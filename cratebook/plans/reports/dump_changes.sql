WITH newest AS (
    SELECT sheet_id, last(dump_id ORDER BY exported_at, dump_id) AS dump_id
    FROM ${valid_dumps} GROUP BY sheet_id
), exported AS (FROM ${load_dumps} SEMI JOIN newest USING (dump_id)),
urls AS (SELECT DISTINCT catalog_url AS url FROM exported),
earlier AS (
    SELECT sheet_id, link, entry_no, score AS old_score
    FROM exported JOIN ${links_of_urls} ON url = catalog_url
    WHERE link IS NOT NULL
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY sheet_id, link)
), later AS (
    SELECT sheet_id, link, row_id, score AS new_score
    FROM ${catalog_entries} SEMI JOIN newest USING (sheet_id)
    WHERE link IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY sheet_id, link)
)
SELECT sheet_id, link,
    CASE WHEN entry_no IS NULL THEN 'added' WHEN row_id IS NULL THEN 'removed'
        WHEN old_score IS NULL AND new_score IS NOT NULL THEN 'rated'
        WHEN old_score IS NOT NULL AND new_score IS NULL THEN 'unrated'
        WHEN old_score <> new_score THEN 'rescored' END AS kind,
    old_score, new_score
FROM earlier FULL JOIN later USING (sheet_id, link)
WHERE kind IS NOT NULL
