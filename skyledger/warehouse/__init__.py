"""Warehouse targets such as dev and prod: named Parquet tables and views that jobs can update safely."""
