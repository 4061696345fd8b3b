"""Column expressions for timestamps, nulls, JSON and text."""
