WITH counted AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY sheet_id ORDER BY requested_at)
        + INTERVAL 30 MINUTE AS after_gap
    FROM (SELECT DISTINCT * FROM mark_requests)
    WHERE received_at <= requested_at + INTERVAL 24 HOUR AND score BETWEEN 0 AND 10
)
SELECT sheet_id, min(requested_at) AS started_at, max(requested_at) AS ended_at,
    count(*) AS requests, avg(score) AS mean_score
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY sheet_id ORDER BY requested_at)
        AS sitting
    FROM counted
)
GROUP BY sheet_id, sitting
