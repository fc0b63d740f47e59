"""Idempotent writers for monthly partitions, catalogs and databases."""
