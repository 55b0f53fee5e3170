"""Structured Streaming ingest of landed search pages and the tables it keeps current."""
