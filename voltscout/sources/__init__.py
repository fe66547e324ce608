"""Readers and writers for Parquet tables, CSV files, landed file contents, HTML grids and exports."""
