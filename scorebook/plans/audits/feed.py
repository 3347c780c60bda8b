"""Audits for late-arriving feed records and updates missed by the daily load, which reads each day only once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from scorebook.baseball import PITCH_COLUMNS, PITCH_KEY, has_complete_key
from scorebook.operators.joins import prefilter_by_ids
from scorebook.operators.reconcile import reconcile_rows
from scorebook.sources.feed import get_latest_records, with_game_day
from scorebook.storage.scratch import checkpoint

# The daily load ingests a game day's rows on the following day and misses any that arrive later.
LOAD_DELAY_DAYS = 1


def find_unapplied_updates(pitches_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the pitches whose latest feed record is ``missing`` from the table or ``differs`` from a stored row."""
    latest_df = checkpoint(get_latest_records(feed_df))
    compare_cols = [name for name in PITCH_COLUMNS if name not in PITCH_KEY]
    return reconcile_rows(
        latest_df,
        prefilter_by_ids(pitches_df, "game_pk", feed_df),
        PITCH_KEY,
        compare_cols,
        "feed_id",
    )


def compute_landing_delays(feed_df: DataFrame) -> DataFrame:
    """Count pitches by game day and days until first arrival, with the cumulative share for that game day."""
    delays_df = (
        with_game_day(feed_df)
        .filter(has_complete_key())
        .groupBy("game_date", *PITCH_KEY)
        .agg(
            datediff(F.min("landed_at").cast("date"), "game_date")
            .cast("bigint")
            .alias("delay_days")
        )
        .groupBy("game_date", "delay_days")
        .agg(count("*").alias("pitch_count"))
    )
    window = Window.partitionBy("game_date")
    return delays_df.select(
        "*",
        (
            F.sum("pitch_count").over(window.orderBy("delay_days"))
            / F.sum("pitch_count").over(window)
        ).alias("landed_share"),
        (col("delay_days") > LOAD_DELAY_DAYS).alias("missed_by_daily_load"),
    )
