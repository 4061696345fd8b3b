"""A star-schema warehouse for music-streaming activity, built on Spark."""
