"""Incremental loads that handle duplicate rows, late-arriving data and replayed deliveries."""
