"""Batch jobs. Each chains normalisers, models and checks, writes tables and is safe to rerun."""
