"""Readers and writers: stored Parquet tables, CSV files and raw upload lines."""
