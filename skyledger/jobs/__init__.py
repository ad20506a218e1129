"""Batch jobs that load, maintain and export the tables of a target."""
