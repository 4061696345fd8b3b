"""Fact table reports: calendar rollups, top-N charts, catalogue breakdowns and session analysis."""
