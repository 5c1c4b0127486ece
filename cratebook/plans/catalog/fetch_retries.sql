WITH failures AS (
    SELECT *, row_number() OVER latest_first AS from_end
    FROM ${checked_responses}
    WHERE verdict <> 'bad_url'
    WINDOW latest_first AS (PARTITION BY link ORDER BY fetched_at DESC, response_id DESC)
    QUALIFY NOT bool_or(verdict = 'accepted') OVER latest_first
)
SELECT link, failures, verdict,
    CASE WHEN verdict NOT IN ('http_error', 'bad_json') THEN 'inspect'
        WHEN failures >= 5 THEN 'give_up' ELSE 'retry' END AS action,
    if(action = 'retry', fetched_at + INTERVAL 10 SECONDS, NULL) AS retry_at
FROM (SELECT *, count(*) OVER (PARTITION BY link) AS failures FROM failures)
WHERE from_end = 1
