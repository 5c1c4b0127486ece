SELECT *,
    (sum(listens) OVER (PARTITION BY sheet_id ORDER BY month_start
        RANGE BETWEEN INTERVAL 11 MONTH PRECEDING AND CURRENT ROW))::BIGINT AS listens_12m,
    (sum(listens) OVER (PARTITION BY sheet_id ORDER BY month_start))::BIGINT AS listens_so_far
FROM (
    SELECT sheet_id, date_trunc('month', listened_on)::DATE AS month_start, count(*) AS listens,
        count(DISTINCT listened_on)::INTEGER AS active_days,
        avg(score) FILTER (score BETWEEN 0 AND 10) AS mean_score
    FROM ${catalog_entries}
    WHERE listened
    GROUP BY ALL
)
