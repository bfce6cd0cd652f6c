"""Detect data quality issues in the raw data, report their impact on the warehouse, and clean the data."""
