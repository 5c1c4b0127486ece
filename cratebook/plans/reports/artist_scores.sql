WITH names AS (
    SELECT credit.id AS artist_id,
        trim(regexp_replace(credit.name, '\([0-9]+\)\z', ''), space) AS artist_name
    FROM (SELECT unnest(artists) AS credit FROM ${stored_records}), ${white_space}
    WHERE credit.name IS NOT NULL
    GROUP BY artist_id, artist_name
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) = 1
)
SELECT artist_id, artist_name, count(*) AS entries, count(DISTINCT sheet_id) AS sheets,
    count(*) FILTER (e.listened) AS listened,
    avg(score) FILTER (score BETWEEN 0 AND 10) AS mean_score
FROM (SELECT *, unnest(list_distinct(main_artists)) AS artist_id FROM ${catalog_entries}) e
LEFT JOIN names USING (artist_id)
WHERE artist_id <> 0
GROUP BY ALL
