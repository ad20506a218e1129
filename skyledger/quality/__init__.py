"""Data quality checks for landed API responses, the raw table and the cleaned readings."""
