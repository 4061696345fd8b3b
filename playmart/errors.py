"""Exceptions that a strict load raises instead of quarantining invalid rows."""

from __future__ import annotations


class StrictLoadError(Exception):
    """Raised when a strict load finds invalid rows. Nothing is written to ``table``."""

    def __init__(self, table: str, rows: int, detail: str) -> None:
        super().__init__(f"nothing was written to {table}: {rows} row(s) {detail}")
        self.table = table
        self.rows = rows


class RejectedRecordsError(StrictLoadError):
    """Raised when raw records are not JSON objects or have values that violate the schema."""


class MissingValuesError(StrictLoadError):
    """Raised when rows have a null in a required column."""
