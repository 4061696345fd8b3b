"""Recommendation, propensity, segmentation, forecast and community models on warehouse data."""
