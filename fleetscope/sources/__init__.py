"""Readers for raw, trusted and dimension data."""
