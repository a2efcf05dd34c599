"""Warehouse models defined as pure functions: three staging tables and two marts."""
