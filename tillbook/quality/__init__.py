"""Read-only data quality checks, with entry points in `queries`."""
