"""Readers for the feed tables, the raw topic records and the saved state."""
