SELECT year // 10 * 10 AS decade,
    (row_number() OVER (PARTITION BY decade
        ORDER BY round(mean_score, 6) DESC, ratings DESC, link))::INTEGER AS place,
    link, title, ratings, mean_score
FROM (SELECT link, count(*) AS ratings, avg(score) AS mean_score FROM ${rating_matrix} GROUP BY ALL)
JOIN ${stored_records} USING (link)
WHERE ratings >= 3 AND year BETWEEN 1000 AND 9999
QUALIFY place <= 100
