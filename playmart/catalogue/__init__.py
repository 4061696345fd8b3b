"""Catalogue maintenance: unmatched play diagnostics, fuzzy matching and artist deduplication."""
