"""Reconciliation of a table, or its aggregates, against an independent source.

Aggregates must have one row per key on both sides, so their joins are not skewed. A join key that
contains a null never matches.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, when

from scorebook.functions.columns import concat_matching_names


def reconcile_counts(
    control_df: DataFrame,
    actual_df: DataFrame,
    key_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Compare ``control_count`` with ``actual_count`` per key, adding ``status`` and ``passed`` columns.

    An inner join compares only keys present on both sides; a full join also fails unmatched keys.
    """
    status = (
        when(col("actual_count").isNull(), "control_only")
        .when(col("control_count").isNull(), "table_only")
        .when(col("control_count") == col("actual_count"), "match")
        .otherwise("mismatch")
    )
    return control_df.join(actual_df, list(key_cols), how).select(
        *key_cols,
        "control_count",
        "actual_count",
        status.alias("status"),
        (status == "match").alias("passed"),
    )


def reconcile_metrics(
    control_df: DataFrame,
    actual_df: DataFrame,
    key_cols: Sequence[str],
    metrics: Collection[str],
) -> DataFrame:
    """Compare metrics for every key on either side, suffixing them with ``_control`` and ``_actual``.

    Missing values default to 0, so an unmatched key passes if all its metrics are zero. ``diff`` lists
    the mismatched metrics and ``passed`` is true if there are none. Other columns pass through.
    """
    passthrough_cols = [
        name
        for name in control_df.columns + actual_df.columns
        if name not in key_cols and name not in metrics
    ]
    metric_cols = [
        f"{metric}_{side}" for metric in metrics for side in ("control", "actual")
    ]
    control_df = control_df.withColumnsRenamed(
        {metric: f"{metric}_control" for metric in metrics}
    )
    actual_df = actual_df.withColumnsRenamed(
        {metric: f"{metric}_actual" for metric in metrics}
    )
    return (
        control_df.join(actual_df, list(key_cols), "full")
        .fillna(0, subset=metric_cols)
        .select(
            *key_cols,
            *passthrough_cols,
            *metric_cols,
            mismatched_metrics(metrics).alias("diff"),
        )
        .withColumn("passed", col("diff") == "")
    )


def reconcile_rows(
    source_df: DataFrame,
    stored_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
    source_id_col: str,
) -> DataFrame:
    """Return source rows (one per key) whose key is ``missing`` from ``stored_df`` or has a row that ``differs``.

    ``diff`` lists the ``compare_cols`` that differ in any of the key's ``stored_rows``. Stored keys may
    be arbitrarily skewed: rows are matched in an inner join, where Spark can split skewed partitions,
    then aggregated by the unique ``source_id_col`` before the outer join, where it can't.
    """
    stored_df = stored_df.select(
        *key_cols, *[col(name).alias(f"_stored_{name}") for name in compare_cols]
    )
    mismatch_flags = {
        name: bool_or(~col(name).eqNullSafe(col(f"_stored_{name}")))
        for name in compare_cols
    }
    matched_df = (
        stored_df.join(source_df, list(key_cols))
        .groupBy(source_id_col)
        .agg(
            count("*").alias("stored_rows"),
            lit("differs").alias("status"),
            concat_matching_names(mismatch_flags).alias("diff"),
        )
    )
    return (
        source_df.join(matched_df, source_id_col, "left")
        .select(*key_cols, *matched_df.columns)
        .filter(~col("diff").eqNullSafe(""))
        .fillna({"stored_rows": 0, "status": "missing", "diff": ""})
    )


def mismatched_metrics(metrics: Collection[str]) -> Column:
    """Return the names of the metrics whose ``_control`` and ``_actual`` columns differ, or '' if none do."""
    return concat_matching_names(
        {
            metric: col(f"{metric}_control") != col(f"{metric}_actual")
            for metric in metrics
        }
    )
