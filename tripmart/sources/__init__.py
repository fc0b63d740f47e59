"""Readers for typed input tables, raw CSV files and the CSV line archive."""
