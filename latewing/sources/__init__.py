"""Readers for the input tables and the raw CSV export."""
