WITH RECURSIVE credits AS ${artist_credits},
edges AS (
    SELECT DISTINCT a.artist_id AS source, b.artist_id AS target
    FROM credits a JOIN credits b USING (link)
), reached(artist_id, origin) AS (
    SELECT source, source FROM edges GROUP BY source HAVING source = min(target)
    UNION
    SELECT target, origin FROM reached JOIN edges ON source = artist_id WHERE origin < target
)
SELECT artist_id, (SELECT count(*) - 1 FROM edges WHERE source = artist_id) AS partners,
    min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY artist_id
