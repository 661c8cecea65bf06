"""Readers for the review tables and for raw corpus text lines."""
