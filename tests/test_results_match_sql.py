"""Tests that each query with a plain SQL equivalent exactly matches DuckDB's result for that SQL."""

import pytest

from scorebook.catalog import QUERIES
from scorebook.plain_sql import has_plain_sql
from tests.support import assert_matches_sql

pytestmark = pytest.mark.parametrize(
    "name", [name for name in QUERIES if has_plain_sql(name)]
)


def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(QUERIES[name](spark, sample_dir), name, sample_dir)


def test_matches_sql_on_edge_case_tables_without_broadcasts(
    spark, awkward_dir, without_broadcasts, name
):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), name, empty_dir)
