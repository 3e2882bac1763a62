"""Readers and writers: Parquet table folders, CSV files and the managed table store."""
