"""Streaming ingestion of the pitch feed in three modes: append all, insert new keys, or upsert latest."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorebook.baseball import PITCH_KEY, has_complete_key
from scorebook.operators.schema import empty_dataframe, sanitize_columns
from scorebook.session import run_concurrently
from scorebook.sources.feed import (
    DELIVERY_COLUMNS,
    to_pitch_schema,
    find_incomplete_key_rows,
    get_latest_records,
    with_game_day,
)
from scorebook.storage.merge import insert_new_keys, upsert_latest
from scorebook.storage.table import Batch, Table
from scorebook.streaming.runner import LandingFileStream, run_available_now

Feed = DataFrame | LandingFileStream

# Each task keeps writers open for up to a month of landing dates, and falls back to sorting only beyond that.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def append_all(table: Table, feed: Feed) -> None:
    """Append every feed row exactly once, without deduplicating, and add its ``landed_on`` date.

    Partition the table by that date: a batch spans few landing dates and is then written without a shuffle.
    Partitioning by game date would scatter each batch's late-arriving rows across many small files.
    """
    is_partitioned_by_landing = table.partition_by == "landed_on"
    write = table.append_as_dealt if is_partitioned_by_landing else table.append

    def prepare_rows(df: DataFrame) -> DataFrame:
        return sanitize_columns(with_game_day(df)).withColumn(
            "landed_on", col("landed_at").cast("date")
        )

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        write(prepare_rows(batch_df), add_columns=True, batch=batch)

    table.create(prepare_rows(empty_dataframe(table.spark, feed.schema)).schema)
    run_available_now(
        feed,
        table,
        "append_all",
        append_batch,
        settings=_UNSORTED_WRITES if is_partitioned_by_landing else None,
    )


def append_new_keys(table: Table, quarantine: Table, feed: Feed) -> None:
    """Append one row for each pitch key that is not already in the table.

    Rows are deduplicated against the table itself, so pitches loaded by other jobs are skipped too.
    """

    def insert_batch(batch_df: DataFrame, batch: Batch) -> None:
        insert_new_keys(
            table, to_pitch_schema(get_latest_records(batch_df)), PITCH_KEY, batch
        )

    _run_keyed_stream(feed, table, quarantine, "append_new_keys", insert_batch)


def keep_latest_editions(table: Table, quarantine: Table, feed: Feed) -> None:
    """Upsert the latest version of each pitch, regardless of arrival order."""

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        upsert_latest(
            table,
            with_game_day(batch_df).filter(has_complete_key()),
            PITCH_KEY,
            DELIVERY_COLUMNS,
            batch,
        )

    table.create(
        sanitize_columns(
            with_game_day(empty_dataframe(table.spark, feed.schema))
        ).schema
    )
    _run_keyed_stream(feed, table, quarantine, "keep_latest_editions", upsert_batch)


def _run_keyed_stream(
    feed: Feed,
    table: Table,
    quarantine: Table,
    name: str,
    write_batch: Callable[[DataFrame, Batch], None],
) -> None:
    """Run a keyed write on each micro-batch while concurrently quarantining rows with incomplete keys."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        run_concurrently(
            table.spark,
            lambda: quarantine.append(
                find_incomplete_key_rows(batch_df), add_columns=True, batch=batch
            ),
            lambda: write_batch(batch_df, batch),
        )
        quarantine.compact()

    run_available_now(feed, table, name, process_batch)
