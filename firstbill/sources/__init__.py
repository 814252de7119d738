"""Readers and writers for Parquet tables, delimited text, databases and the proposal API."""
