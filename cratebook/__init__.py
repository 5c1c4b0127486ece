"""Spark jobs that validate, enrich, rate and publish listeners' sheets of music releases."""

__version__ = "0.1.0"
