"""Data sources and sinks: landing areas, CSV files, notifications and Parquet tables."""
