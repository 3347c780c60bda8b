"""Generic operators that take DataFrames and column names and contain no baseball-specific logic."""
