"""Duplicate key detection, deduplication and key-level diffs.

These operators use aggregations rather than windows: partial aggregation reduces each key to one row
per task before the shuffle, so they tolerate arbitrary key skew. Keys are compared null-safely.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from scorebook.functions.columns import column, concat_matching_names


def duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per duplicate key, with its row count (``copies``) and any additional aggregates."""
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("copies"), *aggregates)
        .filter(col("copies") > 1)
    )


def count_duplicate_keys(
    tables: Mapping[str, DataFrame], table_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count the duplicate keys of each table in ``table_keys``. A key counts once, however often it repeats."""
    count_dfs = [
        duplicate_keys(tables[name], key_cols).agg(
            lit(name).alias("table_name"), count("*").alias("duplicate_keys")
        )
        for name, key_cols in table_keys.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs).withColumn(
        "passed", col("duplicate_keys") == 0
    )


def conflicting_columns(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, with ``diff`` listing the columns that have conflicting values."""
    conflicts = {
        name: _has_conflicting_values(column(name))
        for name in df.columns
        if name not in key_cols
    }
    return duplicate_keys(df, key_cols, concat_matching_names(conflicts).alias("diff"))


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the full row with the greatest ``order_cols`` values."""
    payload = struct(*[column(name) for name in df.columns if name not in key_cols])
    latest_df = df.groupBy(*key_cols).agg(
        max_by(payload, struct(*order_cols)).alias("_latest")
    )
    return latest_df.select(*key_cols, "_latest.*").select(*map(column, df.columns))


def changed_keys(
    old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ, as multisets, between two DataFrames with the same columns.

    ``change`` is added, removed or changed; ``old_rows`` and ``new_rows`` are the key's row counts.
    """
    combined_df = old_df.withColumn("_is_new", lit(False)).unionByName(
        new_df.withColumn("_is_new", lit(True))
    )
    # Each task holds its distinct rows in memory, and a split of a highly compressed file can contain millions.
    # Rebalance to bound the partition size, using a hash instead of the key so Spark can still split a hot key.
    rebalanced_df = combined_df.withColumn("_key_hash", F.hash(*key_cols)).hint(
        "rebalance", "_key_hash"
    )
    row_counts_df = rebalanced_df.groupBy(*map(column, old_df.columns)).agg(
        count_if(~col("_is_new")).alias("old_rows"),
        count_if("_is_new").alias("new_rows"),
    )
    key_counts_df = row_counts_df.groupBy(*key_cols).agg(
        bool_or(col("old_rows") != col("new_rows")).alias("differs"),
        F.sum("old_rows").alias("old_rows"),
        F.sum("new_rows").alias("new_rows"),
    )
    change = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return key_counts_df.filter("differs").select(
        *key_cols, change.alias("change"), "old_rows", "new_rows"
    )


def _has_conflicting_values(value: Column) -> Column:
    return (F.min(value) != F.max(value)) | count(value).between(1, count("*") - 1)
