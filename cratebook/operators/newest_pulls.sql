-- The rows of each sheet's newest pull, each once, with their width.
SELECT DISTINCT sheet_id, row_no, pulled_at, cells,
    coalesce(list_max(list_filter(range(1, len(cells) + 1),
        lambda i: trim(cells[i], space) <> '')), 0)::INTEGER AS width
FROM sheet_pulls, ${white_space}
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY sheet_id)
