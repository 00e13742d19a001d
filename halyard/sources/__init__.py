"""Readers for the stored tables, landed files and raw gateway events."""
