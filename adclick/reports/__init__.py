"""Reports on logs, lookups and models. Each takes DataFrames and returns a DataFrame."""
