-- Each row of `store`, which the enclosing query defines, with its defect and sheet cells.
WITH credits AS (
    SELECT link, unnest(artists).name AS name, generate_subscripts(artists, 1) AS position
    FROM store
), names AS (
    SELECT link, string_agg(cleaned, ', ' ORDER BY position) AS joined
    FROM (
        SELECT link, trim(regexp_replace(name, '\([0-9]+\)\z', ''), space) AS cleaned,
            min(position) AS position
        FROM credits, ${white_space} GROUP BY ALL
    )
    GROUP BY link
)
SELECT link,
    CASE WHEN link LIKE '%/master/%' AND main_release IS NULL THEN 'no_main_release'
        WHEN title IS NULL THEN 'no_title'
        WHEN coalesce(len(artists), 0) = 0 THEN 'no_artists' END AS defect,
    if(contains(title, '''') OR regexp_full_match(title, '[0-9:]*'), '=T("' || title || '")', title)
        AS album_name,
    coalesce(joined, '') AS cover_artists,
    coalesce(array_to_string(list_filter(list_transform(artists, lambda artist: artist.id),
        lambda id: id <> 0), '; '), '') AS main_artists,
    coalesce(array_to_string(list_sort(list_distinct(genres)), '; '), '') AS genres,
    coalesce(array_to_string(list_sort(list_distinct(styles)), '; '), '') AS styles
FROM store LEFT JOIN names USING (link)
