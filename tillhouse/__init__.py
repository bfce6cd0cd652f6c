"""Tillhouse: a retail sales warehouse on Spark, from file ingestion to reports and dashboard tables."""

__version__ = "0.1.0"
