SELECT row_id, s.sheet_id, coalesce(s.score, '') AS old_score,
    last(q.score ORDER BY requested_at, request_id) AS score,
    coalesce((last(o.listened_on ORDER BY requested_at, request_id)
        FILTER (o.listened_on IS NOT NULL) - DATE '1899-12-30')::VARCHAR, s.listened_on, '')
        AS listened_on,
    count(*) AS marks, last(request_id ORDER BY requested_at, request_id) AS last_request_id
FROM ${mark_outcomes} o
JOIN (SELECT DISTINCT * FROM mark_requests) q USING (request_id)
JOIN sheet_rows s USING (row_id)
GROUP BY row_id, s.sheet_id, s.score, s.listened_on
