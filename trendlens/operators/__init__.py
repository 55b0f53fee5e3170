"""Relational steps from DataFrame to DataFrame."""
