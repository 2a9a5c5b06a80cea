"""Jobs over the project tables: each function takes (spark, data folder) and returns a DataFrame."""
