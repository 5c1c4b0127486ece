-- Every URL in any table, with its link.
WITH urls AS (
    SELECT catalog_url AS url FROM sheet_rows
    UNION SELECT url FROM catalog_records
    UNION SELECT url FROM catalog_responses
    UNION SELECT catalog_url FROM add_requests
    UNION SELECT catalog_url FROM mark_requests
)
SELECT * FROM ${links_of_urls}
