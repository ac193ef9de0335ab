"""Whole jobs over the purchase tables: each takes (spark, tables_dir) and returns a DataFrame."""
