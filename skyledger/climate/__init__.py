"""Anomalies, trends, records and weather events."""
