"""Jobs for publishing sheets as CSV."""
