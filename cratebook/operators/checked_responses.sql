-- Each distinct response with its verdict, and its payload as `body` if that is a JSON object.
WITH parsed AS (
    SELECT response_id, link, fetched_at,
        CASE WHEN link IS NULL OR NOT is_strict THEN 'bad_url'
            WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN try(json_type(payload)) IS DISTINCT FROM 'OBJECT' THEN 'bad_json' END AS early,
        if(early IS NULL, payload, NULL) AS body
    FROM (SELECT DISTINCT * FROM catalog_responses) JOIN ${url_links} USING (url)
)
SELECT response_id, link, fetched_at, body,
    len(list_distinct(json_keys(body)))::INTEGER AS key_count,
    CASE WHEN early IS NOT NULL THEN early
        WHEN key_count <= 3 THEN 'too_few_keys'
        WHEN link LIKE '%/master/%'
            AND (json_type(body, 'main_release') IN ('BIGINT', 'UBIGINT')) IS NOT TRUE
        THEN 'no_main_release'
        ELSE 'accepted' END AS verdict,
    if(json_type(body, 'title') = 'VARCHAR', body ->> 'title', NULL) AS title
FROM parsed
