"""Jobs that process listeners' requests to add and rate entries."""
