"""DataFrame transformations. Each takes DataFrames and returns a DataFrame (or a pair)."""
