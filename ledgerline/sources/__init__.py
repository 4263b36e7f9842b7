"""Readers: source tables, the landing bucket's listing and its CSV files."""
