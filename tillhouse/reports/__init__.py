"""Business reports built from the raw staging tables (including duplicates) rather than the warehouse."""
