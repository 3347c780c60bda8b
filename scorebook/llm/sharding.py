"""Size-bounded sharding with extendible hashing, in plain Spark SQL.

A directory assigns rows to buckets by hash prefix. A bucket splits on one more bit only when it exceeds
the byte limit (Fagin et al., "Extendible hashing", 1979). As a corpus grows, each row therefore either
stays in its shard or moves to a descendant of that shard.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from scorebook.functions.columns import column
from scorebook.operators.joins import broadcast_materialized_if_small
from scorebook.storage.scratch import scratch_tables, write_and_read

HASH_BITS = 62
_ADDED_COLUMNS = ("n_bytes", "shard_id", "depth", "shard_bytes", "oversized")


def row_hash(key_columns: Sequence[str]) -> Column:
    """Return the hash whose leading bits determine a row's shard."""
    return shiftrightunsigned(xxhash64(*map(column, key_columns)), 64 - HASH_BITS)


def build_shard_directory(
    docs: DataFrame,
    max_bytes: int,
    key_columns: Sequence[str] = ("doc_id", "text"),
    text_column: str = "text",
) -> DataFrame:
    """Return ``shard_id``, ``depth``, ``shard_rows``, ``shard_bytes`` and ``oversized`` for each non-empty shard.

    A shard holds the rows that share a ``depth``-bit hash prefix. In binary, its id is a 1 followed by that
    prefix. A row's size is the UTF-8 byte length of its text. A shard is ``oversized`` only if it exceeds
    ``max_bytes`` and cannot be split: it holds a single text, or rows with identical ``key_columns``.

    Each pass aggregates rows by a prefix long enough for nearly all buckets, and resolves every depth up
    to that length at once. Only rows in buckets that are still too large need another pass.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    with scratch_tables(docs.sparkSession) as materialize:
        pending_df = materialize(
            docs.select(
                row_hash(key_columns).alias("hash"),
                _byte_count(text_column).alias("bytes"),
            )
        )
        largest_bytes, min_depth, leaf_dfs = (
            pending_df.agg(F.sum("bytes")).first()[0] or 0,
            0,
            [],
        )
        while largest_bytes is not None:
            max_depth = min(
                HASH_BITS,
                min_depth + math.ceil(math.log2(max(largest_bytes / max_bytes, 1))) + 4,
            )
            buckets_df = materialize(
                _expand_buckets(pending_df, min_depth, max_depth, max_bytes)
            )
            leaf_dfs.append(buckets_df.filter(~col("splits")))
            overflow_df = buckets_df.filter(col("splits") & (col("depth") == max_depth))
            largest_bytes, min_depth = (
                overflow_df.agg(F.max("shard_bytes")).first()[0],
                max_depth + 1,
            )
            pending_df = pending_df.join(
                overflow_df,
                _shard_id(col("hash"), lit(max_depth)) == col("shard_id"),
                "left_semi",
            )
        is_oversized = (col("shard_bytes") > max_bytes).alias("oversized")
        shards_df = reduce(DataFrame.union, leaf_dfs).select(
            "shard_id", "depth", "shard_rows", "shard_bytes", is_oversized
        )
        return write_and_read(shards_df)


def assign_shards(
    docs: DataFrame,
    max_bytes: int,
    key_columns: Sequence[str] = ("doc_id", "text"),
    text_column: str = "text",
) -> DataFrame:
    """Add each row's ``n_bytes``, and the ``shard_id``, ``depth``, ``shard_bytes`` and ``oversized`` of its shard.

    See ``build_shard_directory``. A shard exactly at the limit is not split. Null keys are hashed like any
    other value, and null texts count as zero bytes. Duplicate rows are retained in the same shard. Empty
    input returns an empty result. The five output columns are overwritten if present; all others are
    preserved. Texts are shuffled only if the directory is too large to broadcast.
    """
    directory_df = build_shard_directory(
        docs, max_bytes, key_columns, text_column
    ).drop("shard_rows")
    # Hashes are uniformly distributed, so only a few shards share each prefix at the minimum depth.
    min_depth = lit(directory_df.agg(F.min("depth")).first()[0] or 0)
    ancestor_id = call_function("shiftright", col("shard_id"), col("depth") - min_depth)
    matches_shard = _shard_id(row_hash(key_columns), col("depth")) == col("shard_id")
    sized_df = docs.drop(*_ADDED_COLUMNS).withColumn(
        "n_bytes", _byte_count(text_column)
    )
    return sized_df.join(
        broadcast_materialized_if_small(directory_df),
        (_shard_id(row_hash(key_columns), min_depth) == ancestor_id) & matches_shard,
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    max_bytes: int,
    key_columns: Sequence[str] = ("doc_id", "text"),
    text_column: str = "text",
) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet to ``output_dir/shard_id=N`` and read it back.

    ``output_dir`` must not already exist. Texts are shuffled once.
    """
    sharded_df = assign_shards(docs, max_bytes, key_columns, text_column)
    sharded_df.hint("rebalance", "shard_id").write.partitionBy("shard_id").parquet(
        output_dir, compression="zstd"
    )
    return (
        docs.sparkSession.read.schema(sharded_df.schema)
        .parquet(output_dir)
        .select(*map(column, sharded_df.columns))
    )


def _expand_buckets(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets reached by splitting from ``min_depth`` to ``max_depth``, each with a ``splits`` flag."""

    def should_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash < max_hash)

    prefix_stats_df = df.groupBy(_shard_id(col("hash"), lit(max_depth))).agg(
        count("*").alias("n"),
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    exploded_df = prefix_stats_df.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    buckets_df = exploded_df.groupBy(
        _shard_id(col("low"), col("depth")).alias("shard_id"), "depth"
    ).agg(
        F.sum("n").alias("shard_rows"),
        F.sum("bytes").alias("shard_bytes"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    sibling_window = Window.partitionBy(shiftright("shard_id", 1))
    parent_splits = should_split(
        F.sum("shard_bytes").over(sibling_window),
        F.min("low").over(sibling_window),
        F.max("high").over(sibling_window),
    )
    flag_columns = {
        "is_reached": (col("depth") == 0) | parent_splits,
        "splits": should_split(col("shard_bytes"), col("low"), col("high")),
    }
    return buckets_df.withColumns(flag_columns).filter("is_reached")


def _shard_id(hash_value: Column, depth: Column) -> Column:
    return call_function(
        "shiftright", hash_value.bitwiseOR(1 << HASH_BITS), HASH_BITS - depth
    )


def _byte_count(text_column: str) -> Column:
    return coalesce(octet_length(column(text_column)), lit(0)).cast("long")
