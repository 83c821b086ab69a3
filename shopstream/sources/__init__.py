"""Readers for the raw input tables and the stored serving tables."""
