WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY sheet_id) AS size
    FROM (SELECT DISTINCT sheet_id, link FROM ${canonical_links} WHERE link IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.sheet_id AS sheet_a, b.sheet_id AS sheet_b, count(*) AS shared_links,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.link = b.link AND a.sheet_id < b.sheet_id
GROUP BY sheet_a, sheet_b, a.size, b.size
HAVING jaccard >= 0.5
