"""User behaviour analytics on the staged event log, including plays that match no song."""
