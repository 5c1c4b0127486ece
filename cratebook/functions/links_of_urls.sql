-- The link of each row of `urls`, a table that the enclosing query defines.
WITH paths AS (
    SELECT url, trim(url, space) AS trimmed,
        regexp_replace(regexp_replace(regexp_replace(trimmed, '(?s)[?#].*', ''),
            '^[A-Za-z][A-Za-z0-9+.-]*:', ''), '^//[^/]*', '') AS path
    FROM urls, ${white_space}
)
SELECT url,
    'https://www.catalog.example/' || coalesce(
        'master/' || nullif(regexp_extract(path, '/master/(?:view/)?([0-9]+)', 1), ''),
        'release/' || nullif(regexp_extract(path, '/release/(?:view/)?([0-9]+)', 1), '')) AS link,
    trimmed = '' AS is_blank,
    regexp_full_match(trim(path, '/'), '(master|release)/[0-9]+') AS is_strict,
    trimmed <> url AS is_padded
FROM paths
