"""Pipelines over a warehouse, and job entry points that run them from a table snapshot."""
