"""Jobs that find related entries, sheets, artists and styles."""
