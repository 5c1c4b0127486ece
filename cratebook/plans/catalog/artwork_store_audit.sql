WITH counted AS (
    SELECT item_key, object_key, missing, coalesce(uses, 0) AS used_by,
        count(object_key) OVER (PARTITION BY object_key) AS sharing_keys
    FROM artwork_map
    LEFT JOIN (SELECT item_key, count(*) AS uses FROM ${artwork_cells} GROUP BY ALL)
        USING (item_key)
)
SELECT * FROM (
    SELECT item_key, unnest([
            if(used_by = 0, 'orphan', NULL),
            if(sharing_keys > 1, 'shared_object', NULL),
            if(used_by > 0 AND (missing OR object_key IS NULL), 'missing_in_use', NULL)
        ]) AS finding, object_key, used_by, sharing_keys
    FROM counted
)
WHERE finding IS NOT NULL
