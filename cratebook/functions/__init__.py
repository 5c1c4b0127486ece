"""Column expressions for cells, links and records, built from native Spark functions."""
