WITH requests AS (
    SELECT DISTINCT mark_requests.*, link,
        CASE WHEN date_text IS NULL THEN requested_at::DATE
            WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_text > '0001'
            THEN try_cast(date_text AS DATE) END AS day
    FROM mark_requests LEFT JOIN ${url_links} ON url = catalog_url
), matches AS (
    SELECT request_id, row_id, if(q.link = r.link, 'link', 'name') AS rule
    FROM requests q JOIN ${checked_rows} r USING (sheet_id)
    WHERE q.link = r.link OR (q.album_name = r.album_name AND q.cover_artists = r.cover_artists
        AND q.release_year::VARCHAR = r.release_year)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY request_id)
)
SELECT request_id, sheet_id,
    CASE WHEN (score BETWEEN 0 AND 10) IS NOT TRUE THEN 'bad_score'
        WHEN day IS NULL AND date_text <> 'no-edit' THEN 'bad_date'
        WHEN matches.row_id IS NULL THEN 'not_found' ELSE 'applied' END AS outcome,
    if(outcome = 'applied', matches.row_id, NULL) AS row_id,
    if(outcome = 'applied', rule, NULL) AS matched_by,
    if(outcome = 'applied', day, NULL) AS listened_on
FROM requests LEFT JOIN matches USING (request_id)
