"""Data I/O: table definitions, raw inputs, CSV files, scratch storage and published releases."""
