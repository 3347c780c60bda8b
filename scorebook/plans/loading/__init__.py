"""Load and repair the pitch table."""
