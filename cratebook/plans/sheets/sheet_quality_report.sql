WITH issues AS (
    SELECT row_id, checked.sheet_id, if(code IS NULL, 'warning', 'error') AS severity,
        count(*) OVER (PARTITION BY checked.sheet_id) AS sheet_size,
        unnest(if(code IS NOT NULL, [code], [
            if(number IS NULL AND score NOT IN ('', 'cant find', 'nope'), 'unexpected_score', NULL),
            if(number NOT BETWEEN 0 AND 10, 'score_out_of_range', NULL),
            if(release_year = '', 'default_year', NULL),
            if(NOT starts_with(album_artwork, '=IMAGE('), 'no_artwork', NULL),
            if(kind = 'unknown', 'unknown_link', NULL),
            if(is_padded, 'padded_link', NULL)])) AS issue
    FROM ${checked_rows} checked JOIN ${canonical_links} USING (row_id)
)
SELECT sheet_id, issue, severity, count(*) AS entries, min(row_id) AS first_row_id,
    count(*) / any_value(sheet_size) AS fraction
FROM issues
WHERE issue IS NOT NULL
GROUP BY ALL
