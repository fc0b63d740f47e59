"""Column expressions for wall-clock calendar fields, exact amounts and strict CSV parsing."""
