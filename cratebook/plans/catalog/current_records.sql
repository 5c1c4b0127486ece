WITH store AS ${stored_records}
SELECT link, fetch_id, fetched_at, versions,
    fetched_at < TIMESTAMP '2024-07-01' - INTERVAL 224 DAY AS is_stale, defect
FROM store JOIN ${described_records} USING (link)
