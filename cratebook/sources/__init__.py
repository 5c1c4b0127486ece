"""Readers for input tables and crash-safe writers for tables and files."""
