"""Jobs for loading, validating, exporting and cleaning sheets."""
