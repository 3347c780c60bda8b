"""Lag and gaps-and-islands operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    getbit,
    inline,
    lag,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    try_add,
    when,
    zip_with,
)

from scorebook.storage.scratch import checkpoint

_WORD_SHIFT = 6
_WORD_BITS = 1 << _WORD_SHIFT
_BLOCK_SHIFT = 22


def with_previous_row(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of the ``order_cols`` of the preceding row with the same key, or null.

    Range partitioning spreads a hot key over many similarly sized tasks. The lag is computed within
    each partition, and only a key's last row in a partition is carried over to the next.
    The key must not be null.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*key_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    sort_key = struct(*order_cols)
    boundaries_df = (
        partitioned_df.groupBy(*key_cols, "_range")
        .agg(F.max(sort_key).alias("_last"))
        .select(
            *key_cols,
            "_range",
            lag("_last")
            .over(Window.partitionBy(*key_cols).orderBy("_range"))
            .alias("_before")
        )
        .filter(col("_before").isNotNull())
    )
    return (
        partitioned_df.withColumn(
            "_inside",
            lag(sort_key).over(
                Window.partitionBy(*key_cols, "_range").orderBy(*order_cols)
            ),
        )
        .join(boundaries_df, [*key_cols, "_range"], "left")
        .select(*df.columns, coalesce("_inside", "_before").alias("previous"))
    )


def find_sequence_gaps(
    df: DataFrame, key_cols: Sequence[str], sequence_col: str
) -> DataFrame:
    """Return each key's missing ranges (``gap_from`` through ``gap_to``) from 1 to its maximum ``sequence_col``.

    Sequence numbers are searched in buckets of about four million, which bounds the work per task.
    """
    numbers_df = df.filter(col(sequence_col) >= 1).select(
        *key_cols, col(sequence_col).cast("bigint").alias("number")
    )
    numbers_df = numbers_df.withColumn(
        "stretch", shiftright(col("number") - 1, _BLOCK_SHIFT)
    )
    gaps_df = _find_gaps_within_buckets(numbers_df, key_cols)
    if not numbers_df.filter(col("number") > 1 << _BLOCK_SHIFT).isEmpty():
        gaps_df = gaps_df.union(_find_gaps_between_buckets(numbers_df, key_cols))
    return gaps_df.filter(col("gap_from") <= col("gap_to"))


def with_run_start(
    intervals_df: DataFrame, key_cols: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add ``run_start``, shared by a key's overlapping or adjacent half-open date intervals.

    The input must have one row per key and start date, so the number of days bounds the window size.
    """
    window = Window.partitionBy(*key_cols).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_start = when(
        col("_reached").isNull() | (col(start_col) > col("_reached")), col(start_col)
    )
    return intervals_df.withColumn("_reached", max_previous_end).select(
        *intervals_df.columns, F.max(new_run_start).over(window).alias("run_start")
    )


def _find_gaps_within_buckets(
    numbers_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the possibly empty gap before each number, except the first number of buckets after bucket 0.

    Numbers are packed into 64-bit bitmaps before the shuffle. This deduplicates them and leaves
    most keys with a single row. Only bitmaps that contain or follow a gap are unpacked.
    """
    offset = col("number") - 1
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), (offset % _WORD_BITS).cast("int")
    )
    lag_default = when(col("stretch") == 0, 0).otherwise(col("least") - 1)
    previous_max = coalesce(
        lag("greatest").over(Window.partitionBy(*key_cols, "stretch").orderBy("base")),
        lag_default,
    )
    bitmaps_df = (
        numbers_df.groupBy(
            *key_cols,
            "stretch",
            (shiftright(offset, _WORD_SHIFT) * _WORD_BITS).alias("base")
        )
        .agg(
            bit_or(bitmask).alias("bits"),
            F.min("number").alias("least"),
            F.max("number").alias("greatest"),
        )
        .withColumn("before", previous_max)
        .filter(col("greatest") - col("before") > bit_count("bits"))
    )
    present_numbers = F.filter(
        sequence("least", "greatest"),
        lambda candidate: getbit("bits", (candidate - col("base") - 1).cast("int"))
        == 1,
    )
    gap_ranges = zip_with(
        array_prepend("present", col("before")),
        "present",
        lambda low, high: struct(
            try_add(low, lit(1)).alias("gap_from"), (high - 1).alias("gap_to")
        ),
    )
    return bitmaps_df.withColumn("present", present_numbers).select(
        *key_cols, inline(gap_ranges)
    )


def _find_gaps_between_buckets(
    numbers_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the possibly empty gap before the first number of each bucket after bucket 0."""
    previous_max = lag("greatest", default=0).over(
        Window.partitionBy(*key_cols).orderBy("stretch")
    )
    return (
        numbers_df.groupBy(*key_cols, "stretch")
        .agg((F.min("number") - 1).alias("gap_to"), F.max("number").alias("greatest"))
        .withColumn("gap_from", previous_max + 1)
        .filter(col("stretch") > 0)
        .select(*key_cols, "gap_from", "gap_to")
    )
