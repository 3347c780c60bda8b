"""Atomic writes to plain Parquet directories, and scratch space for intermediate results."""
