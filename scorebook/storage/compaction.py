"""Compact the files in each table partition toward a target file size."""

import json
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    from_json,
    least,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StructType

from scorebook.functions.columns import column
from scorebook.operators.schema import empty_dataframe
from scorebook.session import temporary_settings
from scorebook.storage.scratch import checkpoint
from scorebook.storage.table import Table, partition_text

TARGET_FILE_BYTES = 128 << 20
# Approximate on-disk bytes per shuffle task. Shuffled rows take several times their on-disk size.
_SHUFFLED_TASK_BYTES = 16 << 20
_REWRITE_SETTINGS = {
    # Defer sorting until a task reaches a second partition, so a task writing one large file skips the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Prevent Spark from collapsing a union of single-partition DataFrames into one task.
    "spark.sql.unionOutputPartitioning": "false",
}


def count_files_by_partition(table: Table) -> DataFrame:
    """Return each ``partition`` as a string, with its number of ``files`` and its share of their ``bytes``."""
    if not table.has_files():
        return empty_dataframe(
            table.spark,
            StructType.fromDDL("partition string, files bigint, bytes double"),
        )
    row_counts = (
        table.read_with_files()
        .groupBy(_partition_value(table).alias("partition"), "_file_path", "_file_size")
        .count()
    )
    row_fraction = col("count") / F.sum("count").over(Window.partitionBy("_file_path"))
    prorated_sizes = row_counts.withColumn("bytes", col("_file_size") * row_fraction)
    return prorated_sizes.groupBy("partition").agg(
        count("*").alias("files"), F.sum("bytes").alias("bytes")
    )


def compact_files(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact only the partitions that have more files than their size requires.

    Returns each ``partition`` with its ``files_before`` and ``files_after``. Each rewrite is an atomic commit,
    so a failure leaves the data unchanged. Compacted data can shrink enough to fit in even fewer files,
    so compaction repeats until it converges, making a second call a no-op.

    Small partitions are shuffled, several per task. Large partitions are coalesced without a shuffle, unless
    they still share cloned files with other partitions; those are first shuffled into small files of their own.
    """
    current_stats = checkpoint(count_files_by_partition(table))
    initial_stats = current_stats.select(
        "partition", col("files").alias("files_before")
    )
    target_files = least(ceil(col("bytes") / target_bytes), "files_before")
    is_fragmented = col("files") > target_files
    while (
        fragmented := current_stats.join(initial_stats, "partition")
        .filter(is_fragmented)
        .select("partition", "bytes", target_files)
        .collect()
    ):
        _rewrite_partitions(table, fragmented, min(_SHUFFLED_TASK_BYTES, target_bytes))
        current_stats = checkpoint(count_files_by_partition(table))
    return initial_stats.join(
        current_stats.select("partition", col("files").alias("files_after")),
        "partition",
    )


def _rewrite_partitions(
    table: Table, fragmented: list[tuple[str, float, int]], task_bytes: int
) -> None:
    coalesce_targets = {
        name: num_files
        for name, size, num_files in fragmented
        if size > task_bytes and not table.is_cloned(name)
    }
    dfs = [
        table.read([name]).coalesce(num_files)
        for name, num_files in coalesce_targets.items()
    ]
    if shuffle_sizes := {
        name: size for name, size, _ in fragmented if name not in coalesce_targets
    }:
        dfs.append(_repartition_by_size(table, shuffle_sizes, task_bytes))
    with temporary_settings(table.spark, _REWRITE_SETTINGS):
        table.rearrange(
            [*coalesce_targets, *shuffle_sizes], reduce(DataFrame.union, dfs)
        )


def _repartition_by_size(
    table: Table, sizes: dict[str, float], task_bytes: int
) -> DataFrame:
    bytes_per_core = sum(sizes.values()) / table.spark.sparkContext.defaultParallelism
    task_ranges = _assign_task_ranges(
        sizes, task_bytes, min(task_bytes, bytes_per_core)
    )
    # Safe to broadcast: the lookup has one row per partition, and a table's partition count is bounded.
    range_entries = explode(
        from_json(lit(json.dumps(task_ranges)), "map<string, array<int>>")
    ).alias("_name", "_span")
    lookup_df = broadcast(table.spark.range(1).select(range_entries))
    hash_columns = [
        column(field.name)
        for field in table.schema
        if isinstance(field.dataType, AtomicType)
    ]
    task_id = col("_span")[0] + pmod(
        xxhash64("_name", *hash_columns), col("_span")[1]
    ).cast("int")
    assigned_df = (
        table.read(sizes)
        .join(lookup_df, _partition_value(table) == col("_name"))
        .withColumn("_task", task_id)
    )
    return (
        assigned_df.drop(*lookup_df.columns)
        .repartitionById(max(map(sum, task_ranges.values())), "_task")
        .drop("_task")
    )


def _assign_task_ranges(
    sizes: dict[str, float], task_bytes: int, max_shared_bytes: float
) -> dict[str, tuple[int, int]]:
    """Return each partition's first task ID and task count. Partitions share a task up to ``max_shared_bytes``."""
    task_ranges = {}
    total_tasks = 0
    current_bytes = math.inf
    for name, size in sorted(sizes.items()):
        num_tasks = math.ceil(size / task_bytes)
        if current_bytes + size > max_shared_bytes:
            total_tasks = total_tasks + num_tasks
            current_bytes = 0
        task_ranges[name] = (total_tasks - num_tasks, num_tasks)
        current_bytes += size
    return task_ranges


def _partition_value(table: Table) -> Column:
    return partition_text(column(table.partition_by) if table.partition_by else lit(0))
