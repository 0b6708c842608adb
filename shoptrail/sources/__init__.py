"""Readers for raw files and stored tables, and the store that jobs write to."""
