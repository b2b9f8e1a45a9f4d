"""Column expressions for text, numbers, times and JSON. All are built from native Spark functions."""
