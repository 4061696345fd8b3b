"""Multi-step pipelines: the full warehouse load and reports on its results."""
