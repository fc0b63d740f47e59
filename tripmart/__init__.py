"""Monthly reporting, data quality, planning and streaming jobs for trip records on Spark."""

__version__ = "0.1.0"
