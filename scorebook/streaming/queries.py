"""Run the streaming jobs by replaying rows from a data folder into a new scratch warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scorebook.baseball import BATTER_METRICS, INJURY_COLUMNS, PITCH_COLUMNS, PITCH_KEY
from scorebook.operators.joins import null_safe_anti_join
from scorebook.plans.audits.controls import extract_latest_leaderboards
from scorebook.plans.defaults import CURRENT_SEASON
from scorebook.sources.dataset import read_feed, read_for_parsing, read_table
from scorebook.streaming import ingest, monitors
from scorebook.streaming.injuries import StreamingInjuries
from scorebook.streaming.runner import replay
from scorebook.warehouse import Warehouse


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed file by file, storing every row exactly once, including late arrivals.

    Returns the table, which has one row per feed row.
    """
    table = Warehouse.scratch(spark).table("landed_pitches", partition_by="landed_on")
    replay(read_feed(spark, data_dir), "feed_id", partial(ingest.append_all, table))
    return table.read().select("feed_id", *PITCH_COLUMNS)


def stream_ingest_once_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the pitch table from the feed without creating duplicates.

    Returns the inserted rows, one per new key.
    """
    warehouse = Warehouse.scratch(spark).with_pitches(data_dir)
    table = warehouse.pitches
    start_version = warehouse.pitches.version
    job = partial(ingest.append_new_keys, table, warehouse.quarantine("feed_rows"))
    replay(read_feed(spark, data_dir), "feed_id", job)
    changed_partitions = table.partitions_changed_after(start_version)
    return null_safe_anti_join(
        table.read(changed_partitions),
        table.read(changed_partitions, start_version).select(*PITCH_KEY).distinct(),
    ).select(*PITCH_COLUMNS)


def stream_upsert_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a table that holds the latest known version of each pitch.

    Returns the table, which has one row per complete key.
    """
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table("latest_pitches", partition_by="game_date")
    quarantine = warehouse.quarantine("feed_rows")
    replay(
        read_feed(spark, data_dir),
        "feed_id",
        partial(ingest.keep_latest_editions, table, quarantine),
    )
    return table.read().select("feed_id", "landed_at", *PITCH_COLUMNS)


def stream_duplicate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert as soon as a duplicate pitch key arrives.

    Returns one alert per key, with its occurrence count and its first and last landing times.
    """
    warehouse = Warehouse.scratch(spark)
    replay(
        _read_feed_arrivals(spark, data_dir),
        "feed_id",
        partial(monitors.raise_duplicate_alerts, warehouse),
    )
    alert_table = monitors.get_alert_table(warehouse)
    return alert_table.read().drop(alert_table.partition_by)


def stream_landing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor hourly feed volume, including counts of late and incomplete rows.

    Returns one row per hour in which data landed.
    """
    table = Warehouse.scratch(spark).table("landing_volume")
    replay(
        _read_feed_arrivals(spark, data_dir),
        "feed_id",
        partial(monitors.monitor_landings, table),
    )
    return table.read()


def stream_batter_reconciliation(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Reconcile batter counts incrementally, adding each batch's counts instead of recomputing the season.

    Returns one row per player, with the metrics that differ from the leaderboards.
    """
    warehouse = Warehouse.scratch(spark)
    counts = monitors.StreamingBatterCounts(warehouse, season)
    leaderboards = extract_latest_leaderboards(
        warehouse, read_table(spark, data_dir, "leader_pages"), season
    )
    counts.start_from(read_table(spark, data_dir, "pitches"), leaderboards)
    input_columns = (
        "feed_id",
        "game_date",
        "game_year",
        "game_type",
        "batter",
        "description",
        "events",
    )
    replay(
        read_table(spark, data_dir, "pitch_feed").select(*input_columns),
        "feed_id",
        counts.follow,
    )
    actual_columns = [
        col(f"{metric}_actual").alias(metric) for metric in BATTER_METRICS
    ]
    return counts.table.read().select("player_id", *actual_columns, "diff")


def stream_injury_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the injury table as each team's newer report arrives.

    Unlike in a refresh, a corrupt report blocks only its own team and season. Returns the current injuries.
    """
    injuries = StreamingInjuries(
        Warehouse.scratch(spark), read_table(spark, data_dir, "injury_tokens")
    )
    replay(
        read_for_parsing(spark, data_dir, "injury_payloads"),
        "payload_id",
        injuries.follow,
    )
    return injuries.read().select("payload_id", *INJURY_COLUMNS)


def _read_feed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pitch_feed").select(
        "feed_id", "landed_at", "game_date", *PITCH_KEY
    )
