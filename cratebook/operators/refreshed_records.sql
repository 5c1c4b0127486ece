-- The record store after it has taken in the accepted responses.
WITH answered AS (
    SELECT link, response_id AS fetch_id, fetched_at, true AS from_response, title,
        if(json_type(body, 'year') LIKE '%BIGINT', try_cast(body ->> 'year' AS INTEGER), NULL)
            AS year,
        if(json_type(body, 'released') = 'VARCHAR', body ->> 'released', NULL) AS released,
        if(json_type(body, 'main_release') LIKE '%BIGINT',
            try_cast(body ->> 'main_release' AS BIGINT), NULL) AS main_release,
        from_json(body -> 'artists', '[{"id": "BIGINT", "name": "VARCHAR"}]') AS artists,
        from_json(body -> 'images', '[{"uri": "VARCHAR"}]') AS images,
        from_json(body -> 'genres', '["VARCHAR"]') AS genres,
        from_json(body -> 'styles', '["VARCHAR"]') AS styles
    FROM ${checked_responses}
    WHERE verdict = 'accepted'
)
SELECT *,
    CASE WHEN NOT from_response THEN 'kept'
        WHEN bool_and(from_response) OVER (PARTITION BY link) THEN 'inserted'
        ELSE 'replaced' END AS outcome
FROM (SELECT *, false AS from_response FROM ${stored_records} UNION ALL BY NAME FROM answered)
QUALIFY row_number() OVER (
    PARTITION BY link ORDER BY fetched_at DESC, from_response DESC, fetch_id DESC) = 1
