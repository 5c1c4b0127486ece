SELECT link, accepted, refused, newest.response_id, newest.fetched_at, newest.title
FROM (
    SELECT link, count(*) FILTER (verdict = 'accepted') AS accepted,
        count(*) FILTER (verdict <> 'accepted') AS refused,
        last(r ORDER BY fetched_at, response_id) FILTER (verdict = 'accepted') AS newest
    FROM ${checked_responses} r
    WHERE verdict <> 'bad_url'
    GROUP BY link
)
