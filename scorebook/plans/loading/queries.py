"""Pitch load and repair queries over a data directory. Writes go to a new scratch warehouse."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from scorebook.baseball import INJURY_COLUMNS, PITCH_COLUMNS, PITCH_KEY
from scorebook.operators.further_fields import FurtherTypes
from scorebook.operators.joins import broadcast_materialized_if_small
from scorebook.operators.profile import column_totals
from scorebook.plans.audits import controls, integrity
from scorebook.plans.defaults import RUN_DATE, WEEK_BEFORE
from scorebook.plans.injuries.refresh import refresh_with_quarantine
from scorebook.plans.loading import days, deliveries, exports, repairs
from scorebook.plans.reports.pitches import count_by_year
from scorebook.session import run_concurrently
from scorebook.sources.dataset import read_feed, read_for_parsing, read_table
from scorebook.sources.exports import (
    EXPORT_COLUMNS,
    profile_export_columns,
    validate_exports,
)
from scorebook.sources.feed import (
    FILE_OPTIONS,
    write_landing_files,
    read_landed_day,
    with_game_day,
)
from scorebook.storage.scratch import new_scratch_path
from scorebook.warehouse import Warehouse

_YESTERDAY = RUN_DATE - timedelta(days=1)
# The feed's retention window, excluding yesterday, which the daily load handles.
_LAST_TWO_WEEKS = (RUN_DATE - timedelta(days=14), RUN_DATE - timedelta(days=2))


def load_pitch_day(
    spark: SparkSession, data_dir: str, day: date = _YESTERDAY
) -> DataFrame:
    """Append one day's feed rows as is and return that day's partition.

    The load does not deduplicate; data quality checks are left to the audits.
    """
    pitches = Warehouse.scratch(spark).with_pitches(data_dir).pitches
    days.load_day(pitches, read_feed(spark, data_dir), day)
    return pitches.read([day]).select(*PITCH_COLUMNS)


def duplicates_from_load(
    spark: SparkSession, data_dir: str, day: date = _YESTERDAY
) -> DataFrame:
    """Load one day and return one row per duplicate key that the load contributed to.

    Separates new duplicates from existing ones without shuffling every key in the table.
    """
    pitches = Warehouse.scratch(spark).with_pitches(data_dir).pitches
    base_version = pitches.version
    days.load_day(pitches, read_feed(spark, data_dir), day)
    return integrity.find_duplicates_since_version(pitches, base_version)


def backfill_missing_days(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill missed runs by appending past days that have no rows in the table.

    Returns one row per stored day, with row counts before and after to identify the backfilled days.
    """
    pitches = Warehouse.scratch(spark).with_pitches(data_dir).pitches
    counts_before = (
        pitches.read().groupBy("game_date").agg(count("*").alias("rows_before"))
    )
    days.backfill_days(pitches, read_feed(spark, data_dir), run_date)
    agg_exprs = [
        count("*").alias("rows_after"),
        count_distinct("game_pk").alias("games"),
    ]
    counts_after = pitches.read().groupBy("game_date").agg(*agg_exprs)
    return counts_before.join(counts_after, "game_date", "right").fillna(
        0, subset=["rows_before"]
    )


def reload_pitch_days(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = _LAST_TWO_WEEKS
) -> DataFrame:
    """Overwrite a date range with the latest feed record for each pitch.

    Repairs days that were loaded twice or only partially. Returns the full table.
    """
    warehouse = Warehouse.scratch(spark).with_pitches(data_dir)
    days.reload_days(warehouse, read_feed(spark, data_dir), *period)
    return warehouse.pitches.read().select(*PITCH_COLUMNS)


def reload_impact(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = _LAST_TWO_WEEKS
) -> DataFrame:
    """Count the keys that a reload inserts, deletes and updates per day.

    A reload deletes pitches that are no longer in the feed, so review this first to avoid a restore.
    """
    warehouse = Warehouse.scratch(spark).with_pitches(data_dir)
    base_version = warehouse.pitches.version
    days.reload_days(warehouse, read_feed(spark, data_dir), *period)
    return days.count_changes_by_day(warehouse.pitches, base_version)


def unloaded_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that have feed rows or exports but no stored rows.

    Returns one row per day in ascending order, with the volume available from each source.
    """
    return days.find_unloaded_days(
        *[
            read_table(spark, data_dir, name)
            for name in ("pitches", "pitch_feed", "pitch_files")
        ]
    )


def read_feed_folders(
    spark: SparkSession, data_dir: str, day: date = date(2024, 8, 24)
) -> DataFrame:
    """Write the feed to CSV, JSON and Parquet landing directories and read one day back from each.

    Identical rows across formats show that the round trip is lossless.
    """
    feed = read_table(spark, data_dir, "pitch_feed")
    landing_dir = new_scratch_path(spark, "landing")

    def write_and_read(file_format: str) -> DataFrame:
        write_landing_files(feed, f"{landing_dir}/{file_format}", file_format)
        landed = read_landed_day(
            spark, f"{landing_dir}/{file_format}", file_format, day, feed.schema
        )
        return with_game_day(landed).select(
            lit(file_format).alias("file_format"), "feed_id", *PITCH_COLUMNS
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(write_and_read, name) for name in FILE_OPTIONS]
        ),
    )


def publish_audited_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish deliveries whose keys are complete and unique, and quarantine the rest.

    Returns one row per delivery, with its audit failures and the publish decision.
    """
    return deliveries.publish_deliveries(
        Warehouse.scratch(spark), read_feed(spark, data_dir)
    )


def pitch_file_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV export's validation status: accepted, empty, missing dates or conflicting column names.

    Explains why a file contributed no rows to a load, and counts records that don't match its header.
    """
    return validate_exports(read_for_parsing(spark, data_dir, "pitch_files"))


def pitch_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every header name found in the exports and the column it maps to.

    The first and last date of each name show when the source schema changed.
    """
    return profile_export_columns(read_table(spark, data_dir, "pitch_files"))


def load_pitch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each CSV export using its own header and load the typed records into one table.

    Returns one row per loaded record, with its file ID. Malformed records are quarantined.
    """
    table = exports.load_exports(
        Warehouse.scratch(spark), read_for_parsing(spark, data_dir, "pitch_files")
    )
    return table.read().select("file_id", *EXPORT_COLUMNS)


def type_further_columns(
    spark: SparkSession, data_dir: str, run_date: date = WEEK_BEFORE
) -> DataFrame:
    """Load exports and injury reports with typed extra columns: declared for ``rehab_games``, otherwise inferred.

    Returns one row per table and populated extra column, with its stored type, counts and sum.
    """
    warehouse = Warehouse.scratch(spark)
    extra_types = FurtherTypes({"rehab_games": "int"}, infer=True)
    files, payloads = (
        read_for_parsing(spark, data_dir, name)
        for name in ("pitch_files", "injury_payloads")
    )
    tokens = read_table(spark, data_dir, "injury_tokens")
    export_table, _ = run_concurrently(
        spark,
        lambda: exports.load_exports(warehouse, files, FurtherTypes(infer=True)),
        lambda: refresh_with_quarantine(
            warehouse, tokens, payloads, run_date, extra_types
        ),
    )
    extras_by_table = {
        "pitches": export_table.read().drop("file_id", *PITCH_COLUMNS),
        "injuries": warehouse.table("salvaged_injuries").read().drop(*INJURY_COLUMNS),
    }
    totals = [
        column_totals(df).select(lit(name).alias("table_name"), "*")
        for name, df in extras_by_table.items()
    ]
    return reduce(DataFrame.union, totals)


def backfill_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing historical days from the CSV exports, adding their extra columns to the schema.

    Returns one row per stored day, with non-null counts for the columns that differ between sources.
    """
    warehouse = Warehouse.scratch(spark).with_pitches(data_dir)
    exports.backfill_exports(
        warehouse, read_for_parsing(spark, data_dir, "pitch_files"), add_columns=True
    )
    stored = warehouse.pitches.read()
    coverage_columns = {
        "with_spin": "release_spin_rate",
        "with_pitcher_1": "pitcher_1",
        "with_bat_speed": "bat_speed",
    }
    # The export-only columns are missing from the schema if nothing was appended.
    non_null_counts = [
        count(name if name in stored.columns else lit(None)).alias(alias)
        for alias, name in coverage_columns.items()
    ]
    return stored.groupBy("game_date").agg(
        count("*").alias("row_count"), *non_null_counts
    )


def recover_lost_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover pitches missing from stored games using the CSV exports; backfills only cover whole days.

    Returns one row per affected game, with the number of pitches recovered.
    """
    warehouse = Warehouse.scratch(spark).with_pitches(data_dir)
    base_version = warehouse.pitches.version
    exports.recover_pitches(warehouse, read_for_parsing(spark, data_dir, "pitch_files"))
    return (
        warehouse.pitches.read_written_after(base_version)
        .groupBy("game_pk")
        .agg(count("*").alias("recovered_pitches"))
    )


def normalize_pitch_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix the malformed codes and incorrect seasons that exclude stored pitches from the counts.

    Returns one row per day and replacement, with the number of rows updated.
    """
    return repairs.normalize_codes(Warehouse.scratch(spark).with_pitches(data_dir))


def upsert_pitch_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's late-arriving records and corrections, which the daily load misses.

    The latest record for a pitch replaces all stored rows with its key. Returns the full table.
    """
    warehouse = Warehouse.scratch(spark).with_pitches(data_dir)
    repairs.merge_corrections(warehouse, read_feed(spark, data_dir))
    return warehouse.pitches.read().select(*PITCH_COLUMNS)


def repair_duplicate_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the table by pitch key and quarantine the removed rows.

    Returns the repaired table, with each key's original row count in ``copies``.
    """
    warehouse = Warehouse.scratch(spark).with_pitches(data_dir)
    repaired_keys = repairs.remove_duplicates(warehouse)
    repaired = warehouse.pitches.read().join(
        broadcast_materialized_if_small(repaired_keys), list(PITCH_KEY), "left"
    )
    return repaired.select(*PITCH_COLUMNS, "copies").fillna(1, subset=["copies"])


def repair_and_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections, drop exact duplicates and reconcile each year against its published control total.

    The counts before and after show how much of a mismatch originated in the warehouse.
    """
    warehouse = Warehouse.scratch(spark).with_pitches(data_dir)
    counts_before = count_by_year(warehouse.pitches.read()).toDF("year", "count_before")
    control_totals, _ = run_concurrently(
        spark,
        lambda: controls.extract_latest_totals(
            warehouse, read_table(spark, data_dir, "total_pages")
        ),
        lambda: repairs.merge_and_deduplicate(warehouse, read_feed(spark, data_dir)),
    )
    counts_after = count_by_year(warehouse.pitches.read()).toDF("year", "count_after")
    return (
        controls.sum_totals(control_totals, ["year"])
        .join(counts_before, "year", "left")
        .join(counts_after, "year", "left")
        .fillna(0, subset=["count_before", "count_after"])
        .withColumn("passed_before", col("count_before") == col("control_count"))
        .withColumn("passed_after", col("count_after") == col("control_count"))
    )
