"""Batch jobs that read raw files or tables and keep the stored tables and reports up to date."""
