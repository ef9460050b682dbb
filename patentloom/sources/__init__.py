"""Readers and writers: zipped feeds, Parquet datasets, staged CSV, warehouse and reports."""
