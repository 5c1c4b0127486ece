SELECT * EXCLUDE (link), listened_on::TIMESTAMP AS listened_at FROM ${catalog_entries}
