"""Reports that join injuries to the games played before, during and after them.

Pitches are aggregated by day or game before they are joined to injuries, which avoids a
per-player Cartesian product of pitches and injuries.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
    when,
)

from scorebook.baseball import PITCH_KEY
from scorebook.operators.joins import as_of_join, interval_join, prefilter_by_ids
from scorebook.operators.sequences import with_run_start
from scorebook.storage.scratch import checkpoint


def merge_injury_spells(injuries: DataFrame, run_date: date) -> DataFrame:
    """Merge each player's overlapping or adjacent injuries into spells. Open injuries extend to ``run_date``."""
    intervals = (
        injuries.withColumn("back", coalesce("returndate", lit(run_date)))
        .filter(col("playerid").isNotNull() & (col("back") > col("date")))
        .groupBy("playerid", "date")
        .agg(
            F.max("back").alias("back"),
            bool_or(col("returndate").isNull()).alias("still_out"),
        )
    )
    return (
        with_run_start(intervals, ["playerid"], "date", "back")
        .groupBy("playerid", col("run_start").alias("spell_start"))
        .agg(
            F.max("back").alias("spell_end"),
            datediff(F.max("back"), F.min("date")).cast("bigint").alias("days_out"),
            count("*").alias("injury_dates"),
            bool_or("still_out").alias("still_out"),
        )
    )


def find_first_games_after_return(pitches: DataFrame, injuries: DataFrame) -> DataFrame:
    """Find the player's first game on or after each reported return date, and the days until that game."""
    returns = injuries.select("playerid", "returndate").dropna().distinct()
    days_played = (
        _unpivot_players(pitches)
        .groupBy("playerid", col("game_date").alias("first_game_date"))
        .agg(F.min("game_pk").alias("game_pk"))
    )
    first_games = as_of_join(
        returns,
        col("returndate"),
        days_played,
        "first_game_date",
        "playerid",
        forward=True,
    )
    return first_games.withColumn(
        "wait_days", datediff("first_game_date", "returndate").cast("bigint")
    )


def find_games_while_injured(pitches: DataFrame, injuries: DataFrame) -> DataFrame:
    """Find games in which a player appears strictly between an injury date and its return date."""
    absences = injuries.select("playerid", "date", "returndate").dropna().distinct()
    absences = absences.withColumns(
        {"first_day": date_add("date", 1), "last_day": date_sub("returndate", 1)}
    )
    matched_pitches = interval_join(
        _unpivot_players(pitches), absences, "playerid", "game_date", "left_semi"
    ).distinct()
    game_days = checkpoint(
        matched_pitches.withColumn(
            "seen_before", _previous_occurrence_day("playerid", *PITCH_KEY)
        )
        .groupBy("playerid", "game_pk", "game_date", "seen_before")
        .agg(count("*").alias("pitches"))
    )
    return (
        interval_join(game_days, absences, "playerid", "game_date")
        .groupBy("playerid", "date", "returndate", "game_pk")
        .agg(
            F.min("game_date").alias("first_date"),
            _sum_first_occurrences("pitches").alias("pitch_count"),
        )
    )


def compute_pre_injury_workloads(pitches: DataFrame, injuries: DataFrame) -> DataFrame:
    """Compute trailing pitch and game counts and the last outing date before each pitcher injury."""
    pitcher_injuries = (
        injuries.filter(col("pos") == "P")
        .select("playerid", "date")
        .dropna()
        .distinct()
    )
    player_pitches = pitches.select(
        col("pitcher").alias("playerid"), "game_date", *PITCH_KEY
    )
    daily_counts = checkpoint(
        prefilter_by_ids(player_pitches, "playerid", pitcher_injuries)
        .distinct()
        .groupBy("playerid", "game_pk", "game_date")
        .agg(count("*").alias("pitches"))
        .withColumn("seen_before", _previous_occurrence_day("playerid", "game_pk"))
        .groupBy("playerid", "game_date", "seen_before")
        .agg(F.sum("pitches").alias("pitches"), count("*").alias("games"))
    )
    lookback_intervals = pitcher_injuries.withColumns(
        {"first_day": date_sub("date", 28), "last_day": date_sub("date", 1)}
    )
    workloads = (
        interval_join(daily_counts, lookback_intervals, "playerid", "game_date")
        .groupBy("playerid", "date")
        .agg(
            F.sum(when(col("game_date") >= date_sub("date", 7), col("pitches"))).alias(
                "pitches_7d"
            ),
            F.sum("pitches").alias("pitches_28d"),
            _sum_first_occurrences("games").alias("games_28d"),
        )
    )
    outings = daily_counts.select(
        "playerid", col("game_date").alias("last_outing")
    ).distinct()
    last_outings = as_of_join(
        pitcher_injuries, date_sub("date", 1), outings, "last_outing", "playerid"
    )
    return workloads.join(last_outings, ["playerid", "date"], "right").fillna(
        0, ["pitches_7d", "pitches_28d", "games_28d"]
    )


def _unpivot_players(pitches: DataFrame) -> DataFrame:
    """Unpivot each pitch into one row for the batter and one for the pitcher."""
    unpivoted = pitches.unpivot(
        ["game_date", *PITCH_KEY], ["batter", "pitcher"], "role", "playerid"
    )
    return unpivoted.filter(col("playerid").isNotNull()).drop("role")


def _previous_occurrence_day(*key_columns: str) -> Column:
    """Return the previous game date for the same key; null unless the key recurs, as in a suspended game."""
    return lag("game_date").over(Window.partitionBy(*key_columns).orderBy("game_date"))


def _sum_first_occurrences(count_column: str) -> Column:
    """Sum ``count_column`` over an interval, counting each key only on its first date in that interval."""
    is_first = col("seen_before").isNull() | (col("seen_before") < col("first_day"))
    return F.sum(when(is_first, col(count_column)))
