"""Star schema transformations, storage layout and analytical queries."""
