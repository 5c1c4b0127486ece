WITH fetches AS (
    SELECT link, fetched_at, metadata.title AS title, metadata.year AS release_year,
        coalesce(array_to_string(list_sort(list_distinct(metadata.styles)), '; '), '') AS styles,
        row_number() OVER (PARTITION BY link ORDER BY fetched_at, fetch_id) AS fetch_no
    FROM catalog_records JOIN ${url_links} USING (url)
    WHERE link IS NOT NULL
), runs AS (
    SELECT link, title, release_year, styles, min(fetch_no) AS first_no,
        min(fetched_at) AS valid_from, count(*) AS fetches
    FROM (
        SELECT *, fetch_no - row_number() OVER (
            PARTITION BY link, title, release_year, styles ORDER BY fetch_no) AS run
        FROM fetches
    )
    GROUP BY link, title, release_year, styles, run
)
SELECT link, (row_number() OVER in_order)::INTEGER AS version_no, valid_from,
    lead(valid_from) OVER in_order AS valid_to, fetches, title, release_year, styles
FROM runs
WINDOW in_order AS (PARTITION BY link ORDER BY first_no)
