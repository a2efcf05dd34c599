"""Normalisers that convert provider payloads into tabular rows."""
