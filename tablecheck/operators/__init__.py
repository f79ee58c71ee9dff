"""Table checks and table operators. Each takes DataFrames and returns a lazy DataFrame."""
