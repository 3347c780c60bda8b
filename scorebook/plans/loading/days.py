"""Load daily partitions of the pitch table from the feed."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from scorebook.baseball import PITCH_KEY
from scorebook.operators.joins import broadcast_if_small
from scorebook.operators.keys import changed_keys
from scorebook.operators.schema import align_to_schema
from scorebook.sources.feed import (
    to_pitch_schema,
    game_day,
    find_incomplete_key_rows,
    get_latest_records,
)
from scorebook.storage.merge import insert_new_keys
from scorebook.storage.table import Table
from scorebook.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_day(pitches: Table, feed: DataFrame, day: date) -> bool:
    """Append all feed rows for a day without deduplicating. Returns whether any rows were written.

    A feed without a ``game_date`` column is treated as a failed download and skipped.
    """
    if "game_date" not in feed.columns:
        log.warning("Skipped the pitches of %s: the feed has no game_date column", day)
        return False
    has_rows = pitches.append(
        to_pitch_schema(feed).filter(col("game_date") == day), add_columns=True
    )
    log.info(
        "Loaded the pitches of %s" if has_rows else "The feed has no pitches of %s", day
    )
    return has_rows


def is_day_loaded(pitches: Table, day: date) -> bool:
    return pitches.has_files() and not pitches.read([day]).isEmpty()


def filter_to_unloaded_days(df: DataFrame, pitches: Table) -> DataFrame:
    """Return the rows whose ``game_date`` is not yet in the pitch table."""
    if not pitches.has_files():
        return df
    return df.join(
        broadcast_if_small(pitches.read().select("game_date").distinct()),
        "game_date",
        "left_anti",
    )


def backfill_days(pitches: Table, feed: DataFrame, run_date: date) -> bool:
    """Append the feed rows for all unloaded days before ``run_date`` in a single commit."""
    historical_rows = to_pitch_schema(feed).filter(col("game_date") < run_date)
    return pitches.append(
        filter_to_unloaded_days(historical_rows, pitches), add_columns=True
    )


def reload_days(
    warehouse: Warehouse, feed: DataFrame, start_date: date, end_date: date
) -> bool:
    """Overwrite the partitions in a date range with the latest feed record for each pitch.

    Partitions with no valid feed rows are left unchanged.
    """
    feed_in_range = feed.filter(game_day().between(start_date, end_date))
    quarantine_incomplete(warehouse, feed_in_range)
    latest_records = to_pitch_schema(
        get_latest_records(feed_in_range, ["game_date", *PITCH_KEY])
    )
    return warehouse.pitches.overwrite_partitions(latest_records, add_columns=True)


def count_changes_by_day(pitches: Table, since_version: int) -> DataFrame:
    """Count the keys added, removed and changed per day since a table version, reading only changed partitions.

    All columns from both versions are compared; a column missing from one version is treated as null there.
    """
    changed_partitions = pitches.partitions_changed_after(since_version)
    old = pitches.read(changed_partitions, since_version)
    new = align_to_schema(
        pitches.read(changed_partitions), old.schema, add_columns=True
    )
    counts = [
        count_if(col("change") == change_type).alias(f"keys_{change_type}")
        for change_type in ("added", "removed", "changed")
    ]
    return (
        changed_keys(align_to_schema(old, new.schema), new, ["game_date", *PITCH_KEY])
        .groupBy("game_date")
        .agg(*counts, F.sum(col("new_rows") - col("old_rows")).alias("row_change"))
    )


def quarantine_incomplete(warehouse: Warehouse, feed: DataFrame) -> None:
    """Quarantine feed rows with an incomplete key. Idempotent across runs."""
    insert_new_keys(
        warehouse.quarantine("feed_rows"), find_incomplete_key_rows(feed), ["feed_id"]
    )


def find_unloaded_days(
    pitches: DataFrame, feed: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the days that have feed rows or exports but no stored pitches, in ascending order."""
    dates_by_source = (
        pitches.select("game_date", lit("stored").alias("source"))
        .union(feed.select(game_day(), lit("feed")))
        .union(files.select("export_date", lit("export")))
    )
    return (
        dates_by_source.groupBy("game_date")
        .agg(
            count_if(col("source") == "stored").alias("stored_rows"),
            count_if(col("source") == "feed").alias("feed_rows"),
            count_if(col("source") == "export").alias("export_files"),
        )
        .filter(col("stored_rows") == 0)
        .drop("stored_rows")
        .orderBy("game_date")
    )
