"""Parse raw CSV lines and load them into the three typed staging tables."""
