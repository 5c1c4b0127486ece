WITH members AS (SELECT *, count(*) OVER (PARTITION BY file_name) AS size FROM ${list_links})
SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS shared_links,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.link = b.link AND a.file_name < b.file_name
GROUP BY file_a, file_b, a.size, b.size
HAVING shared_links >= 3 AND jaccard >= 0.25
