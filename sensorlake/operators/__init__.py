"""Dataset operators: each takes staging DataFrames and returns a DataFrame."""
