"""Warehouse serving layer: recent history, extracts, dashboard data and ad hoc SQL."""
