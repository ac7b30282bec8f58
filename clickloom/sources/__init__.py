"""Readers for input files and tables, and writers that are safe to rerun."""
