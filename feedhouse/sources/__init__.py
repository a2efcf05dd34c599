"""Readers and writers for input tables, the raw lake, the warehouse and JSON files."""
