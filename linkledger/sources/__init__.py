"""Readers and writers for dataset directories, versioned Parquet tables, CSV files and databases."""
