"""Column expressions for parsing numbers, splitting CSV lines, aggregating and formatting."""
