SELECT sheet_id, first_day, last_day, (last_day - first_day + 1)::INTEGER AS day_count, listens,
    (first_day - lag(last_day) OVER (PARTITION BY sheet_id ORDER BY first_day) - 1)::INTEGER
        AS pause_days,
    row_number() OVER (PARTITION BY sheet_id ORDER BY day_count DESC, first_day) = 1 AS is_longest
FROM (
    SELECT sheet_id, min(listened_on) AS first_day, max(listened_on) AS last_day,
        count(*) AS listens
    FROM (
        SELECT *, listened_on - DATE '1970-01-01'
            - dense_rank() OVER (PARTITION BY sheet_id ORDER BY listened_on) AS streak
        FROM ${catalog_entries}
        WHERE listened
    )
    GROUP BY sheet_id, streak
)
