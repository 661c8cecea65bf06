"""End-to-end jobs over a folder of review tables."""
