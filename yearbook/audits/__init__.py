"""Data quality checks for incoming data, stored facts, API harvests and load runs."""
