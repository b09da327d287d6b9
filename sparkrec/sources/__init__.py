"""Declared schemas, readers and writers: record tables, CSV, parameter
files and keyed Parquet tables."""
