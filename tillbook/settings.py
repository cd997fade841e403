"""Defaults shared by all jobs."""

from datetime import date

# Default as-of date for ages, inactivity periods and future-date checks in the Python API.
# The CLI always requires an explicit date.
REPORTING_DATE = date(2026, 4, 1)
