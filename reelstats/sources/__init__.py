"""Readers and writers: raw Parquet inputs, CSV files and named tables."""
