"""Dashboard queries over order lines: filters, scorecards, trends and breakdowns."""
