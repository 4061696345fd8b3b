"""Storage layer: Parquet tables, insert operations and the warehouse that groups the tables."""
