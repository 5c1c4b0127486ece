SELECT *, row_number() OVER (PARTITION BY sheet_id ORDER BY listened_on DESC, row_id DESC)
    <= count(*) OVER (PARTITION BY sheet_id) // 5 AS is_test
FROM (
    SELECT sheet_id, link, row_id, score, listened_on
    FROM ${catalog_entries}
    WHERE link IS NOT NULL AND score BETWEEN 0 AND 10
    QUALIFY row_id = min(row_id) OVER (PARTITION BY sheet_id, link)
)
