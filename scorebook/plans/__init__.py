"""Baseball data jobs, organized by topic.

In each topic, ``queries`` exposes the jobs as functions that take a SparkSession and a data directory.
The other modules implement them on DataFrames and tables, and the ``.sql`` files provide plain SQL
reference implementations for the tests.
"""
