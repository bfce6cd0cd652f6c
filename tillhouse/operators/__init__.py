"""Reusable DataFrame operations that Spark does not provide, all robust to key skew."""
