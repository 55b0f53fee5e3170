"""Readers and writers: landed search pages, parquet tables, CSV, JSON lines and JDBC."""
