"""Join utilities that broadcast the smaller side when it fits and fall back to a shuffle join otherwise."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    last,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from scorebook.functions.columns import column
from scorebook.session import temporary_settings
from scorebook.storage.scratch import checkpoint

BROADCAST_LIMIT_CONF = "spark.scorebook.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
# Estimated size per row and per value in a join's hash table, which stores the keys twice.
_BYTES_PER_ROW = 48
_BYTES_PER_VALUE = 16
_DAYS_PER_BUCKET = 32
_SLICES_PER_PARTITION = 16
# Each key sets four bits in one 64-bit Bloom filter word. Bit positions are read from its hash at these offsets.
_BLOOM_BIT_OFFSETS = (40, 46, 52, 58)
_BLOOM_KEYS_PER_WORD = 4


def fits_broadcast(
    spark: SparkSession, row_count: int, column_count: int, text_bytes: int = 0
) -> bool:
    """Return whether the estimated size of a join side is within the session's broadcast limit."""
    estimated_bytes = (
        row_count * (_BYTES_PER_ROW + column_count * _BYTES_PER_VALUE) + text_bytes
    )
    return estimated_bytes <= _broadcast_limit(spark)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and add a broadcast hint if it fits the limit.

    Measuring up front avoids a shuffle of the larger side that adaptive query execution would
    already have started. If it doesn't fit, a sort-merge join reshuffles both sides, which is the
    plan shape Spark needs to split skewed partitions.
    """
    return broadcast_materialized_if_small(checkpoint(df))


def broadcast_materialized_if_small(df: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, for a DataFrame read directly from a checkpoint or files."""
    _, is_small = _measure_for_broadcast(df)
    return broadcast(df) if is_small else df.hint("merge")


class KeySet:
    """An exact key filter that avoids shuffling nearly all non-matching rows.

    If the keys are too large to broadcast, a Bloom filter sized to fit the broadcast limit prefilters
    the rows before the join. Key comparison is null-safe. Both inputs are scanned several times,
    so they should come from a checkpoint or from files.
    """

    def __init__(self, keys: DataFrame):
        key_count, is_small = _measure_for_broadcast(keys)
        self._keys = broadcast(keys) if is_small else keys.hint("merge")
        self._filter = None
        if not is_small:
            max_words = _broadcast_limit(keys.sparkSession) // (
                _BYTES_PER_ROW + 2 * _BYTES_PER_VALUE
            )
            key_hash = xxhash64(*map(column, keys.columns))
            word_index = pmod(
                key_hash, max(1, min(key_count // _BLOOM_KEYS_PER_WORD, max_words))
            )
            mask = reduce(
                Column.bitwiseOR,
                [
                    _bit_mask(shiftright(key_hash, offset))
                    for offset in _BLOOM_BIT_OFFSETS
                ],
            )
            self._filter = broadcast(
                checkpoint(
                    keys.groupBy(word_index.alias("_word")).agg(
                        bit_or(mask).alias("_bits")
                    )
                )
            )
            self._passes = (word_index == col("_word")) & (
                bitwise_not("_bits").bitwiseAND(mask) == 0
            )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter without a shuffle, keeping all matching rows and possibly some false positives."""
        if self._filter is None:
            return null_safe_semi_join(df, self._keys)
        return (
            df.join(self._filter, self._passes, "left_semi")
            if self._can_screen(df)
            else df
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return null_safe_semi_join(
            self.narrow(df) if self._can_screen(df) else df, self._keys
        )

    def remove(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        if not self._can_screen(df):
            return null_safe_anti_join(df, self._keys)
        return df.join(self._filter, self._passes, "left_anti").union(
            null_safe_anti_join(self.narrow(df), self._keys)
        )

    def _can_screen(self, df: DataFrame) -> bool:
        """Return whether a Bloom filter exists and can be applied to ``df``.

        Equal values are only guaranteed equal hashes if their types match and no collation applies.
        """
        return self._filter is not None and all(
            (name, dtype) in df.dtypes and "collate" not in dtype
            for name, dtype in self._keys.dtypes
        )


class PartitionedRows:
    """A DataFrame that is partitioned and sorted once for repeated joins on the same key.

    Keys with more than 1/16 of an average partition's rows are salted into slices of about that size,
    using the hash of ``spread_by``. There are thus at most 16 hot keys per partition, so the list can be
    broadcast at any input size. The input is scanned several times, so it should come from a checkpoint.
    """

    def __init__(self, df: DataFrame, key: str, spread_by: str):
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows_per_slice = df.count() // (num_partitions * _SLICES_PER_PARTITION) + 1
        slice_counts = df.groupBy(key).agg(
            ceil(count("*") / rows_per_slice).alias("_slices")
        )
        self._key = key
        self._hot_keys = broadcast(checkpoint(slice_counts.filter("_slices > 1")))
        salted_df = self._with_slice(df, pmod(xxhash64(spread_by), col("_slices")))
        # Disable AQE because checkpointing an adaptive plan loses its output partitioning and ordering.
        with temporary_settings(
            df.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        ):
            self.rows = checkpoint(
                salted_df.repartition(
                    num_partitions, key, "_slice"
                ).sortWithinPartitions(key, "_slice")
            )

    def join(self, other_df: DataFrame) -> DataFrame:
        """Inner join on the key, shuffling only ``other_df``. Null keys never match."""
        replicated_df = self._with_slice(
            other_df, explode(sequence(lit(0), col("_slices") - 1))
        )
        return self.rows.join(replicated_df.hint("merge"), [self._key, "_slice"]).drop(
            "_slice"
        )

    def _with_slice(self, df: DataFrame, salt: Column) -> DataFrame:
        with_slice_counts = df.join(self._hot_keys, self._key, "left").fillna(
            1, ["_slices"]
        )
        return with_slice_counts.withColumn("_slice", salt).drop("_slices")


def prefilter_by_ids(df: DataFrame, name: str, other_df: DataFrame) -> DataFrame:
    """Drop rows with no match in ``other_df`` before a join on the id column ``name``, without shuffling ``df``.

    This is best-effort: if ``other_df`` has too many ids to broadcast, all rows within their min/max
    range are kept. The range filter also lets Parquet scans skip row groups. Null ids never match.
    """
    ids = checkpoint(other_df.select(name).distinct())
    id_count, min_id, max_id = ids.agg(count(name), F.min(name), F.max(name)).first()
    in_range_df = df.filter(col(name).between(min_id, max_id))
    if not fits_broadcast(df.sparkSession, id_count, column_count=1):
        return in_range_df
    return in_range_df.join(
        broadcast(ids.toDF("_id")), col(name) == col("_id"), "left_semi"
    )


def semi_join_with_pushdown(
    df: DataFrame, keys: DataFrame, max_pushdown_keys: int = 50
) -> DataFrame:
    """Semi join on all columns of ``keys``. Small key sets become a filter to allow predicate pushdown."""
    key_rows = keys.dropna().take(max_pushdown_keys + 1)
    if len(key_rows) > max_pushdown_keys:
        return df.join(broadcast_if_small(keys), keys.columns, "left_semi")
    predicates = [
        reduce(and_, [column(name) == key[name] for name in keys.columns])
        for key in sorted(key_rows)
    ]
    return df.filter(reduce(or_, predicates, lit(False)))


def null_safe_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns, using null-safe equality."""
    return _filter_by_keys(df, keys, "left_semi")


def null_safe_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of ``null_safe_semi_join``."""
    return _filter_by_keys(df, keys, "left_anti")


def interval_join(
    points: DataFrame, intervals: DataFrame, key: str, day: str, how: str = "inner"
) -> DataFrame:
    """Join each point to the intervals with the same key where ``first_day <= day <= last_day``.

    Both sides are split into buckets of about a month, so points are compared only with nearby intervals
    and skewed keys are spread across buckets. Intervals are exploded only into buckets that contain
    a point, so a sentinel end date in the year 9999 is cheap. ``how`` is inner or left_semi.
    """
    point_buckets = (
        points.select(_bucket(col(day)).alias("bucket"))
        .distinct()
        .agg(collect_list("bucket"))
        .first()[0]
    )
    first_bucket = _bucket(col("first_day"))
    last_bucket = _bucket(col("last_day"))
    buckets = F.filter(
        lit(point_buckets).cast("array<bigint>"),
        lambda bucket: bucket.between(first_bucket, last_bucket),
    )
    bucketed_intervals = (
        intervals.filter(col("first_day") <= col("last_day"))
        .withColumnRenamed(key, "_key")
        .withColumn("_bucket", explode(buckets))
    )
    join_conditions = [
        col(key) == col("_key"),
        _bucket(col(day)) == col("_bucket"),
        col(day).between(col("first_day"), col("last_day")),
    ]
    return points.join(
        broadcast_if_small(bucketed_intervals), join_conditions, how
    ).drop("_key", "_bucket")


def as_of_join(
    probes: DataFrame,
    probe_day: Column,
    events: DataFrame,
    event_day: str,
    key: str,
    forward: bool = False,
) -> DataFrame:
    """Left join each probe row to the latest event with the same key on or before its day.

    With ``forward``, use the earliest event on or after its day. Both sides must be unique per key
    and day, so the date range bounds each window partition. No probe-event pairs are generated.
    """
    event_columns = [name for name in events.columns if name != key]
    timeline = events.select(
        key, col(event_day).alias("_day"), struct(*event_columns).alias("_event")
    ).unionByName(probes.withColumn("_day", probe_day), allowMissingColumns=True)
    sort_order = [desc("_day") if forward else asc("_day"), col("_event").isNull()]
    window = (
        Window.partitionBy(key)
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("_nearest", last("_event", ignorenulls=True).over(window))
        .filter(col("_event").isNull())
        .select(*probes.columns, "_nearest.*")
    )


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)))


def _measure_for_broadcast(df: DataFrame) -> tuple[int, bool]:
    """Return the row count and whether the DataFrame fits the broadcast limit."""
    if not all(isinstance(field.dataType, AtomicType) for field in df.schema):
        raise TypeError("can't measure nested columns")
    byte_sums = [
        F.sum(octet_length(column(name)))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_count, *text_bytes = df.agg(count("*"), *byte_sums).first()
    return row_count, fits_broadcast(
        df.sparkSession, row_count, len(df.columns), sum(filter(None, text_bytes))
    )


def _bit_mask(position: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63).cast("int")
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_aliases = [f"_key_{position}" for position in range(len(keys.columns))]
    join_conditions = [
        column(name).eqNullSafe(col(alias))
        for name, alias in zip(keys.columns, key_aliases)
    ]
    return df.join(keys.toDF(*key_aliases), join_conditions, how)


def _bucket(day: Column) -> Column:
    return floor(unix_date(day) / _DAYS_PER_BUCKET)
