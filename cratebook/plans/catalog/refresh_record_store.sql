SELECT link, outcome, fetch_id AS source_id, fetched_at, title, year AS release_year, main_release,
    len(artists)::INTEGER AS artist_count
FROM ${refreshed_records}
