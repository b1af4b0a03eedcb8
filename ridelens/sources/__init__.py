"""Scans and sinks: Parquet tables, CSV files, delivered CSV lines and text output."""
