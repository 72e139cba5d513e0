"""Readers for the raw fleet tables, always with declared schemas."""
