"""Data tests for the marts and data quality metrics for the source tables."""
