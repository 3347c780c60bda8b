"""Load baseball data into Parquet tables with Spark and run data quality checks."""

__version__ = "0.1.0"
