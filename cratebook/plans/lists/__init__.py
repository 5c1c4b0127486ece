"""Jobs for loading, comparing and importing third-party published lists."""
