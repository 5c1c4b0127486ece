WITH failing AS (
    SELECT *, count(*) OVER image AS failures
    FROM (SELECT DISTINCT * FROM image_downloads WHERE override_key IS NULL)
    WINDOW image AS (PARTITION BY image_url)
    QUALIFY bool_or(http_status BETWEEN 200 AND 299) OVER image IS NOT TRUE
        AND row_number() OVER (image ORDER BY downloaded_at DESC, download_id DESC) = 1
)
SELECT image_url, failures, http_status,
    CASE WHEN http_status >= 400 AND http_status <> 429 THEN 'replace'
        WHEN failures >= 3 THEN 'give_up' ELSE 'retry' END AS action,
    if(action = 'retry',
        downloaded_at + to_seconds([1, 2][failures] + if(http_status = 429, 60, 0)),
        NULL) AS retry_at
FROM failing
