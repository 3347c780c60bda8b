"""Tests that jobs avoid unnecessary shuffles of wide rows and keep the data per task bounded."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, md5, nullif, repeat, xxhash64

from scorebook.operators.joins import (
    BROADCAST_LIMIT_CONF,
    KeySet,
    null_safe_semi_join,
    null_safe_anti_join,
)
from scorebook.operators.keys import changed_keys
from scorebook.plans.loading import repairs
from scorebook.session import temporary_settings
from scorebook.sources.feed import write_landing_files, read_landed_day, with_game_day
from scorebook.storage.compaction import compact_files
from scorebook.streaming.ingest import append_all
from scorebook.streaming.runner import LandingFileStream
from tests.support import (
    assert_same_rows,
    build_table_df,
    generate_large_pitches,
    sum_shuffle_write_bytes,
    task_metrics,
    values,
)

PITCH_COUNT = 2000
TEXT_BYTES = PITCH_COUNT * 2000


@pytest.fixture
def small_broadcasts(spark):
    """Lower the broadcast threshold so that a few hundred keys exceed it."""
    with temporary_settings(
        spark,
        {BROADCAST_LIMIT_CONF: "8000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.mark.parametrize("kind, step", [("bigint", 50), ("bigint", 2), ("int", 50)])
def test_key_set_is_exact_regardless_of_filter_saturation(
    spark, small_broadcasts, kind, step
):
    df = spark.range(10_000).select("id", nullif(col("id") % 3, lit(0)).alias("part"))
    keys = df.filter(col("id") % step == 0).withColumn("id", col("id").cast(kind))
    df = df.union(df)
    key_set = KeySet(keys.union(keys))
    assert_same_rows(key_set.keep(df), null_safe_semi_join(df, keys))
    assert_same_rows(key_set.remove(df), null_safe_anti_join(df, keys))


def test_deduplication_shuffles_unique_rows_only_on_write(
    spark, warehouse, small_broadcasts
):
    pitches = generate_large_pitches(PITCH_COUNT)
    warehouse.pitches.append(build_table_df(spark, "pitches", *pitches, *pitches[:100]))
    with task_metrics(spark) as tasks:
        repairs.merge_and_deduplicate(warehouse, build_table_df(spark, "pitch_feed"))
    assert_same_rows(
        warehouse.pitches.read(), build_table_df(spark, "pitches", *pitches)
    )
    assert TEXT_BYTES < sum_shuffle_write_bytes(tasks) < 2 * TEXT_BYTES


def test_compaction_scales_task_count_with_partitions_at_constant_task_size(
    spark, warehouse
):
    table = warehouse.table("numbers", partition_by="day")
    num_days = 3 * spark.sparkContext.defaultParallelism
    df = spark.range(num_days * 1000).select(
        (col("id") % num_days).alias("day"), xxhash64("id").alias("number")
    )
    for predicate in ("number < 0", "number >= 0"):
        table.append(df.filter(predicate))
    with task_metrics(spark) as tasks:
        file_counts = compact_files(table, target_bytes=15_000)
    assert values(file_counts, "files_before", "files_after") == [(2, 1)] * num_days
    assert_same_rows(table.read(), df)
    write_tasks = [task for task in tasks if task.outputMetrics().recordsWritten()]
    assert [task.shuffleReadMetrics().recordsRead() for task in write_tasks] == [
        1000
    ] * num_days
    assert not any(
        task.peakExecutionMemory() for task in write_tasks
    ), "a task with one file has nothing to sort"


def test_large_partition_compacts_to_one_file_without_single_task_shuffle(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "scorebook.storage.compaction._SHUFFLED_TASK_BYTES", 20_000, raising=False
    )
    table = warehouse.table("numbers", partition_by="day")
    df = spark.range(20_000).select(
        (col("id") % 2).alias("day"), xxhash64("id").alias("number")
    )
    df.repartition(3).write.parquet(str(tmp_path / "origin"))
    table.clone_from(str(tmp_path / "origin"))
    with task_metrics(spark) as tasks:
        file_counts = compact_files(table)
    assert values(file_counts, "files_before", "files_after") == [(3, 1)] * 2
    assert_same_rows(table.read(), df)
    assert max(task.shuffleReadMetrics().recordsRead() for task in tasks) < 3000
    assert max(task.outputMetrics().recordsWritten() for task in tasks) == 10_000


def test_merge_corrections_shuffles_unchanged_rows_only_on_write(
    spark, warehouse, small_broadcasts
):
    pitches = generate_large_pitches(PITCH_COUNT)
    corrections = generate_large_pitches(100, batter=11)
    warehouse.pitches.append(build_table_df(spark, "pitches", *pitches))
    with task_metrics(spark) as tasks:
        repairs.merge_corrections(
            warehouse, build_table_df(spark, "pitch_feed", *corrections)
        )
    corrected = [{**pitch, "game_date": date(2024, 9, 1)} for pitch in corrections]
    assert_same_rows(
        warehouse.pitches.read(),
        build_table_df(spark, "pitches", *corrected, *pitches[100:]),
    )
    assert TEXT_BYTES < sum_shuffle_write_bytes(tasks) < 1.5 * TEXT_BYTES


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_landing_files_are_compressed_and_ingested_without_shuffle_or_sort(
    spark, warehouse, tmp_path, file_format
):
    feed = build_table_df(
        spark, "pitch_feed", *[{"des": "Ball one. " * 200}] * PITCH_COUNT
    )
    landing = tmp_path / "landing"
    write_landing_files(feed, str(landing), file_format)
    assert (
        sum(path.stat().st_size for path in landing.rglob("part-*")) < TEXT_BYTES / 10
    )
    table = warehouse.table("feed", partition_by="landed_on")
    with task_metrics(spark) as tasks:
        append_all(
            table, LandingFileStream(spark, str(landing), file_format, feed.schema)
        )
    assert_same_rows(table.read().drop("landed_on"), with_game_day(feed))
    assert (
        sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks)
        < PITCH_COUNT / 10
    )
    assert not any(
        task.peakExecutionMemory()
        for task in tasks
        if task.outputMetrics().recordsWritten()
    )


def test_csv_header_detection_does_not_buffer_data_rows(spark, tmp_path):
    row_count = 100_000
    row_bytes = 2000
    day = date(2024, 9, 1)
    feed = spark.range(row_count).select(
        lit(day).alias("game_date"), repeat(lit("x"), row_bytes).alias("des")
    )
    write_landing_files(feed, str(tmp_path), "csv")
    with task_metrics(spark) as tasks:
        landed_df = read_landed_day(
            spark, str(tmp_path), "csv", day, feed.drop("des").schema
        )
    assert landed_df.columns == feed.columns and landed_df.count() == row_count
    assert max(task.peakExecutionMemory() for task in tasks) < row_count * row_bytes / 2


def test_changed_keys_peak_memory_is_below_input_split_size(spark):
    row_count, row_bytes = 150_000, 2048
    old_df = spark.range(row_count, numPartitions=1).withColumn(
        "text", repeat(md5(col("id").cast("string")), 64)
    )
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    with temporary_settings(spark, settings), task_metrics(spark) as tasks:
        changes = values(changed_keys(old_df, old_df.filter("id != 7"), ["id"]))
    assert changes == [(7, "removed", 1, 0)]
    assert max(task.peakExecutionMemory() for task in tasks) < row_count * row_bytes / 2
