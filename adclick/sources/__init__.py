"""Readers and writers for Parquet tables, delimited text, scratch space and stored tables."""
