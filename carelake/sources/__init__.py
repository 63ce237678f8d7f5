"""Readers for the raw lake tables and the delivered files."""
