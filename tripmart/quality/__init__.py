"""Data quality checks that detect problems in a delivery before it reaches a report."""
