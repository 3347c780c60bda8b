"""Data quality checks for key uniqueness and reconciliation against sources and control totals."""
