"""Data quality checks and contact list exclusion reports."""
