"""Analytical reports on the stored tables."""
