"""Exact column statistics for groups of any size."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    median,
    rint,
    struct,
    when,
)

from scorebook.functions.columns import column, is_finite
from scorebook.operators.joins import broadcast_if_small
from scorebook.storage.scratch import checkpoint

_MAX_READING = 1000
_HISTOGRAM_BINS = 4096


def profile_columns(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return exact row, null and distinct counts for each group and non-grouping column.

    Values are pre-aggregated before the shuffle, which partitions by value rather than by group alone.
    Columns of the same type are unpivoted together, so none is compared as a string or read twice.
    """
    cols_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        if name not in group_cols:
            cols_by_type[dtype].append(column(name))
    profile_dfs = [
        df.unpivot(list(group_cols), cols, "column_name", "value")
        .groupBy(*group_cols, "column_name", "value")
        .count()
        .groupBy(*group_cols, "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("value").isNull(), col("count")).otherwise(0)).alias(
                "null_count"
            ),
            count("value").alias("distinct_count"),
        )
        for cols in cols_by_type.values()
    ]
    return reduce(DataFrame.unionByName, profile_dfs)


def aggregate_with_median(
    df: DataFrame, key_cols: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per non-null key, with ``aggregates`` and the exact ``median`` of its finite values.

    Spark's median holds a group's distinct values in one task's memory. That is bounded for measurements
    with one decimal place and magnitude up to 1000, so those take a single pass. Groups with any other
    value fall back to an iterative histogram search that never collects the values.
    """
    df = df.dropna(subset=list(key_cols))
    finite_value = when(is_finite(col(value_col)), col(value_col).cast("double"))
    fits_fast_path = (F.abs(finite_value) <= _MAX_READING) & (
        rint(finite_value * 10) / 10 == finite_value
    )
    bounds = struct(
        count(finite_value).alias("size"),
        F.min(finite_value).alias("low"),
        F.max(finite_value).alias("high"),
    )
    aggregated_df = checkpoint(
        df.groupBy(*key_cols).agg(
            *aggregates,
            median(when(fits_fast_path, finite_value)).alias("median"),
            when(bool_or(~fits_fast_path), bounds).alias("_search"),
        )
    )
    unresolved_df = aggregated_df.filter(col("_search").isNotNull()).select(
        *key_cols, "_search.*"
    )
    if unresolved_df.isEmpty():
        return aggregated_df.drop("_search")
    middle_values_df = _find_median_values(
        df.select(*key_cols, finite_value.alias("value")), key_cols, unresolved_df
    )
    medians_df = middle_values_df.groupBy(*key_cols).agg(
        (F.min("low") / 2 + F.max("low") / 2).alias("_found")
    )
    result_df = aggregated_df.join(medians_df, list(key_cols), "left").withColumn(
        "median", coalesce("_found", "median")
    )
    return result_df.drop("_search", "_found")


def _find_median_values(
    values_df: DataFrame, key_cols: Sequence[str], bounds_df: DataFrame
) -> DataFrame:
    """Find the values at each key's middle ranks by narrowing the range until ``low`` equals ``high``."""
    middle_ranks = array_distinct(
        array(expr("(size + 1) DIV 2"), expr("size DIV 2 + 1"))
    )
    targets_df = bounds_df.withColumn("middle", explode(middle_ranks)).withColumn(
        "rank", col("middle")
    )
    target_cols = [*key_cols, "middle", "rank"]
    preceding_count = F.sum("size").over(
        Window.partitionBy(*target_cols).orderBy("band")
    ) - col("size")
    resolved_dfs = []
    while True:
        resolved_dfs.append(targets_df.filter("low = high").select(*key_cols, "low"))
        unresolved_df = targets_df.filter("low < high").select(
            *target_cols, "low", "high"
        )
        if unresolved_df.isEmpty():
            return reduce(DataFrame.union, resolved_dfs)
        targets_df = checkpoint(
            values_df.join(broadcast_if_small(unresolved_df), list(key_cols))
            .filter("value BETWEEN low AND high")
            # Group by a struct: the bare key would reuse the join's partitioning and disable skew splitting.
            .groupBy(
                struct(*target_cols).alias("target"), _histogram_bin().alias("band")
            )
            .agg(
                count("*").alias("size"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
            )
            .select("target.*", "band", "size", "low", "high")
            .withColumn("rank", col("rank") - preceding_count)
            .filter("rank BETWEEN 1 AND size")
        )


def _histogram_bin() -> Column:
    # Normalize by the magnitude first so that subtracting extreme values doesn't overflow.
    magnitude = greatest(F.abs("low"), F.abs("high"))
    value, low, high = (col(name) / magnitude for name in ("value", "low", "high"))
    return floor((value - low) / (high - low) * _HISTOGRAM_BINS)


def column_totals(df: DataFrame) -> DataFrame:
    """Return each column's type, non-null and null counts, and sum where applicable. Omit all-null columns."""

    def build_stats(name: str, dtype: str) -> Column:
        numeric_value = (
            column(name).cast("double")
            if dtype in ("boolean", "int", "bigint", "double")
            else lit(None)
        )
        non_null_count = count(column(name))
        return struct(
            lit(name),
            lit(dtype),
            non_null_count,
            count("*") - non_null_count,
            F.sum(numeric_value),
        )

    fields = "column_name: string, data_type: string, filled_rows: bigint, null_rows: bigint, total: double"
    column_stats = array(
        *[
            build_stats(*name_and_type).cast(f"struct<{fields}>")
            for name_and_type in df.dtypes
        ]
    )
    totals_df = df.agg(
        count("*"), column_stats.cast(f"array<struct<{fields}>>").alias("columns")
    )
    return totals_df.select(inline("columns")).filter(col("filled_rows") > 0)
