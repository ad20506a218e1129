"""The model pipeline: transforms raw data into staged readings, the fact table and the monthly summary."""
