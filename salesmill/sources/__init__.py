"""Readers and writers for Parquet inputs, CSV files, catalog tables, stored targets and databases."""
