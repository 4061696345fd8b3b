"""Readers for raw JSON feeds and source Parquet tables, and loaders for the staging tables."""
