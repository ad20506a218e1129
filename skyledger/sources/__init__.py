"""Readers and parsers for source data: Parquet tables, JSON responses, range responses and CSV files."""
