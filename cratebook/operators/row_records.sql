-- Each linked row's records, cover and release date. The enclosing query defines `store` and
-- `row_links`. The date means something for good rows only.
WITH found AS (
    SELECT row_id, r.link, master.fetch_id AS master_fetch_id, edition.fetch_id AS release_fetch_id,
        coalesce(master.images[1].uri, edition.images[1].uri) AS cover_url,
        master.link IS NOT NULL AND edition.link IS NOT NULL AS has_both,
        if(master.link IS NULL, edition.year, master.year) AS record_year,
        CASE WHEN regexp_full_match(edition.released, '[0-9]{4}') THEN edition.released || '-01-01'
            WHEN regexp_matches(edition.released, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN edition.released END AS written,
        try(make_date(nullif(written[1:4]::INTEGER, 0), greatest(written[6:7]::INTEGER, 1),
            greatest(written[9:10]::INTEGER, 1))) AS released_on,
        entry.release_year AS sheet_year
    FROM row_links r
    LEFT JOIN store master ON master.link = if(r.link LIKE '%/master/%', r.link, NULL)
    LEFT JOIN store edition ON edition.link = if(r.link LIKE '%/master/%',
        'https://www.catalog.example/release/' || master.main_release, r.link)
    LEFT JOIN ${catalog_entries} entry USING (row_id)
    WHERE r.link IS NOT NULL
)
SELECT *,
    CASE WHEN has_both AND written IS NOT NULL AND released_on IS NULL THEN 'impossible'
        WHEN has_both AND record_year >= 1000 AND year(released_on) = record_year THEN 'released'
        WHEN NOT has_both AND record_year BETWEEN 1000 AND 9999 THEN 'record_year'
        WHEN sheet_year BETWEEN 1 AND 9999 THEN 'sheet_year'
        ELSE 'impossible' END AS origin,
    CASE origin WHEN 'released' THEN released_on
        WHEN 'record_year' THEN make_date(record_year, 1, 1)
        WHEN 'sheet_year' THEN make_date(sheet_year, 1, 1) END AS release_date
FROM found
