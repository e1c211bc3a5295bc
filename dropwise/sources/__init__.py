"""Readers for the stored tables and raw uploaded files."""
