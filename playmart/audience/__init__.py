"""Low-cost analytics for large audiences: sketches, listener similarity and user sampling."""
