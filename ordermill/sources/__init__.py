"""Readers and writers for Parquet tables, CSV exports and incoming files, and relational databases."""
