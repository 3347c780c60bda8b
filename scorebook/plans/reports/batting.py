"""Batting statistics. Each report aggregates pitches first to avoid skew from a hot batter ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    max_by,
    rank,
    sort_array,
    struct,
    unix_date,
)

from scorebook.baseball import (
    BATTER_METRICS,
    GUEST_BATTER_ID,
    PITCH_KEY,
    has_complete_key,
    is_hit,
    is_regular_season,
)


def compute_season_counts(pitches: DataFrame) -> DataFrame:
    """Compute each batter's regular-season counts using the leaderboard's metric names, without deduplicating."""
    counts = [
        count_if(predicate()).alias(metric)
        for metric, predicate in BATTER_METRICS.items()
    ]
    return (
        pitches.filter(is_regular_season())
        .groupBy("game_year", col("batter").alias("player_id"))
        .agg(*counts)
    )


def build_plate_appearances(pitches: DataFrame) -> DataFrame:
    """Build one row per plate appearance, with the values of its last pitch and its pitch type sequence.

    Pitches are deduplicated first by taking the minimum of each column per pitch key.
    """
    last_pitch_columns = ("game_date", "batter", "pitcher", "events")
    agg_exprs = [
        F.min(name).alias(name) for name in (*last_pitch_columns, "pitch_type")
    ]
    pitch = struct("pitch_number", coalesce("pitch_type", lit("?")).alias("type"))
    sorted_pitches = sort_array(collect_list(pitch))
    return (
        pitches.filter(has_complete_key())
        .groupBy(*PITCH_KEY)
        .agg(*agg_exprs)
        # An at-bat spans partitions here, so partial aggregation would only bloat the shuffle with one-pitch lists.
        .repartition("game_pk", "at_bat_number")
        .groupBy("game_pk", "at_bat_number")
        .agg(
            max_by(struct(*last_pitch_columns), "pitch_number").alias("last"),
            count("*").alias("pitch_count"),
            array_join(sorted_pitches["type"], "-").alias("pitch_sequence"),
        )
        .select("game_pk", "at_bat_number", "last.*", "pitch_count", "pitch_sequence")
    )


def rank_hit_leaders(pitches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` batters by hits in each regular season, including ties and excluding the guest ID.

    Spark applies the rank limit in each task before the shuffle, so no task sorts a whole season.
    """
    return (
        pitches.filter(is_regular_season() & is_hit())
        .filter(col("game_year").isNotNull() & (col("batter") != GUEST_BATTER_ID))
        .select("game_year", "batter", "game_pk", "at_bat_number")
        .distinct()
        .groupBy("game_year", "batter")
        .agg(count("*").alias("hits"))
        .withColumn(
            "hit_rank",
            rank().over(Window.partitionBy("game_year").orderBy(desc("hits"))),
        )
        .filter(col("hit_rank") <= top_n)
        .withColumn("hit_rank", col("hit_rank").cast("bigint"))
    )


def compute_rolling_hit_rates(pitches: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute plate appearances and hit rate over the trailing ``window_days`` for each batter and day played.

    The window runs over one row per batter and day, which bounds its partition size.
    """
    daily_counts = (
        pitches.filter(is_regular_season())
        .filter(
            "batter IS NOT NULL AND at_bat_number IS NOT NULL AND events IS NOT NULL"
        )
        .groupBy("batter", "game_date", "game_pk", "at_bat_number")
        .agg(bool_or(is_hit()).alias("is_hit"))
        .groupBy("batter", "game_date")
        .agg(count("*").alias("appearances"), count_if("is_hit").alias("hits"))
    )
    trailing_window = (
        Window.partitionBy("batter")
        .orderBy(unix_date("game_date"))
        .rangeBetween(1 - window_days, 0)
    )
    appearances = F.sum("appearances").over(trailing_window)
    hits = F.sum("hits").over(trailing_window)
    return daily_counts.select(
        "batter",
        "game_date",
        appearances.alias(f"appearances_{window_days}d"),
        hits.alias(f"hits_{window_days}d"),
        (hits / appearances).alias(f"hit_rate_{window_days}d"),
    )
