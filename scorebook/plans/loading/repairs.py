"""Pitch table repairs. Each is a single commit that rewrites only the affected date partitions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    struct,
    trim,
    upper,
    when,
    xxhash64,
)

from scorebook.baseball import PITCH_COLUMNS, PITCH_KEY, calendar_year, has_complete_key
from scorebook.operators.joins import KeySet, broadcast_materialized_if_small
from scorebook.operators.keys import latest_per_key
from scorebook.operators.schema import sanitize_columns
from scorebook.plans.loading.days import quarantine_incomplete
from scorebook.session import run_concurrently
from scorebook.sources.feed import to_pitch_schema, get_latest_records
from scorebook.storage.merge import (
    find_matching_partitions,
    replace_keys,
    sync_keys,
    upsert,
)
from scorebook.storage.scratch import checkpoint, scratch_tables
from scorebook.storage.table import Batch, Table
from scorebook.warehouse import Warehouse

_ROW_ID = "_row"


def merge_corrections(warehouse: Warehouse, feed: DataFrame) -> None:
    """Upsert the latest feed record for each pitch, replacing all stored rows with the same key."""
    quarantine_incomplete(warehouse, feed)
    upsert(warehouse.pitches, to_pitch_schema(get_latest_records(feed)), PITCH_KEY)


def remove_duplicates(warehouse: Warehouse) -> DataFrame:
    """Keep one row per complete key and move all other rows to the ``removed_pitches`` quarantine.

    The table has no load timestamp, so the row with the most non-null values is kept. Returns
    the repaired keys with their original row counts in ``copies``.
    """
    invalid_keys, invalid_rows = _find_invalid_keys(warehouse.pitches)
    non_null_count = sum(col(name).isNotNull().cast("int") for name in PITCH_COLUMNS)
    rank_columns = {"_filled": non_null_count, "_tie": xxhash64(*PITCH_COLUMNS)}
    ranked = invalid_rows.filter(has_complete_key()).withColumns(rank_columns)
    deduplicated = checkpoint(
        latest_per_key(ranked, PITCH_KEY, list(rank_columns)).drop(*rank_columns)
    )
    rows_to_remove = invalid_rows.join(
        broadcast_materialized_if_small(deduplicated.select(_ROW_ID)),
        _ROW_ID,
        "left_anti",
    )
    _quarantine_rows(warehouse, rows_to_remove.drop(_ROW_ID), "remove_duplicates")
    replace_keys(
        warehouse.pitches, invalid_keys.select(*PITCH_KEY), deduplicated.drop(_ROW_ID)
    )
    return invalid_keys


def merge_and_deduplicate(warehouse: Warehouse, feed: DataFrame) -> None:
    """Merge the feed, quarantine stored rows with incomplete keys and drop exact duplicates in one commit.

    Conflicting rows with the same key are all kept unless the feed corrects them, because there is
    no way to tell which is correct.
    """
    with scratch_tables(warehouse.spark) as materialize:
        latest_records, (invalid_keys, invalid_rows), _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                sanitize_columns(to_pitch_schema(get_latest_records(feed)))
            ),
            lambda: _find_invalid_keys(warehouse.pitches),
            lambda: quarantine_incomplete(warehouse, feed),
        )
        invalid_rows = invalid_rows.drop(_ROW_ID)
        _quarantine_rows(
            warehouse, invalid_rows.filter(~has_complete_key()), "merge_and_deduplicate"
        )
        uncorrected = (
            invalid_rows.filter(has_complete_key())
            .distinct()
            .join(latest_records, list(PITCH_KEY), "left_anti")
        )
        source_rows = checkpoint(uncorrected).unionByName(
            latest_records, allowMissingColumns=True
        )
        sync_keys(warehouse.pitches, invalid_keys.select(*PITCH_KEY), source_rows)


def normalize_codes(warehouse: Warehouse) -> DataFrame:
    """Normalize case and whitespace in the codes that counts filter on, and align seasons with the game date.

    Returns this run's change log: each column's old and new value and the number of affected rows.
    """
    normalized_columns = {
        "game_year": calendar_year(),
        "game_type": upper(trim("game_type")),
        "description": lower(trim("description")),
        "events": lower(trim("events")),
    }
    replacements = [
        struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("old_value"),
            value.cast("string").alias("new_value"),
        )
        for name, value in normalized_columns.items()
    ]
    needs_update = greatest(
        *[~col(name).eqNullSafe(value) for name, value in normalized_columns.items()]
    )
    candidates = (
        warehouse.pitches.read()
        .filter(needs_update)
        .select("game_date", inline(array(*replacements)))
    )
    grouped = candidates.filter("old_value IS DISTINCT FROM new_value").groupBy(
        *candidates.columns
    )
    changes = warehouse.log_changes(
        "normalized_codes",
        warehouse.pitches,
        grouped.agg(count("*").alias("row_count")),
    )
    partitions = [
        row["game_date"] for row in changes.select("game_date").distinct().collect()
    ]
    warehouse.pitches.rewrite_partitions(
        partitions, warehouse.pitches.read(partitions).withColumns(normalized_columns)
    )
    return changes


def _find_invalid_keys(pitches: Table) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate or incomplete keys with their ``copies`` count, and their rows with unique row IDs.

    Detection scans only the three key columns; only the matching partitions are read in full.
    """
    key_counts = pitches.read().groupBy(*PITCH_KEY).agg(count("*").alias("copies"))
    invalid_keys = checkpoint(
        key_counts.filter((col("copies") > 1) | ~has_complete_key())
    )
    partitions = find_matching_partitions(pitches, invalid_keys.select("game_pk"))
    invalid_rows = KeySet(invalid_keys.select(*PITCH_KEY)).keep(
        pitches.read(partitions)
    )
    return invalid_keys, checkpoint(
        invalid_rows.withColumn(_ROW_ID, monotonically_increasing_id())
    )


def _quarantine_rows(warehouse: Warehouse, df: DataFrame, repair_name: str) -> None:
    """Quarantine rows before they are deleted. The write is idempotent if the delete fails and is retried."""
    reason = when(has_complete_key(), "duplicate_key").otherwise("incomplete_key")
    batch = Batch(repair_name, warehouse.pitches.version)
    warehouse.quarantine("removed_pitches").append(
        df.withColumn("reason", reason), add_columns=True, batch=batch
    )
