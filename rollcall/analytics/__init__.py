"""Analytical queries on a loaded ledger that supplement the standard reports."""
