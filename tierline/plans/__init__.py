"""Jobs over the stored tables: each takes (spark, base folder, parameters) and returns a DataFrame."""
