-- The distinct real artists of every current record.
SELECT DISTINCT link, credit.id AS artist_id
FROM (SELECT link, unnest(artists) AS credit FROM ${stored_records})
WHERE credit.id <> 0
