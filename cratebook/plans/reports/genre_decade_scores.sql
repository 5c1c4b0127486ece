WITH entries AS (
    SELECT *, release_year // 10 * 10 AS own_decade
    FROM ${catalog_entries}
    WHERE release_year BETWEEN 1000 AND 9999
), by_genre AS (
    SELECT row_id, own_decade, unnest(if(genres = [], [''], genres)) AS own_genre FROM entries
), memberships AS (
    SELECT row_id, 'genre_decade' AS grain, own_genre AS genre, own_decade AS decade FROM by_genre
    UNION SELECT row_id, 'genre', own_genre, 0 FROM by_genre
    UNION SELECT row_id, 'decade', '*', own_decade FROM entries
    UNION SELECT row_id, 'total', '*', 0 FROM entries
)
SELECT grain, genre, decade, count(*) AS entries, count(*) FILTER (e.listened) AS listened,
    count(*) FILTER (e.dropped) AS dropped,
    avg(score) FILTER (score BETWEEN 0 AND 10) AS mean_score,
    stddev_pop(score) FILTER (score BETWEEN 0 AND 10) AS sd_score
FROM memberships JOIN entries e USING (row_id)
GROUP BY ALL
