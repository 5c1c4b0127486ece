SELECT * EXCLUDE (old_score) FROM ${mark_listened}
