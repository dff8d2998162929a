"""Readers for the source tables and the raw files they are built from."""
