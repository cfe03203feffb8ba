"""Readers for the market tables and vendor-supplied CSV files."""
