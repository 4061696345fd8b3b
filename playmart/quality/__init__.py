"""Data quality checks: constraint validation, column profiling and reconciliation."""
