"""Player dimension table, built from the ids and names in the other tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count_distinct,
    count_if,
    struct,
    when,
)


def build_player_directory(
    pitches: DataFrame, injuries: DataFrame, leaderboards: DataFrame
) -> DataFrame:
    """Build one row per player id in any source, with latest names, career span, and game and injury counts.

    Each source is aggregated to one row per player before the joins, so hot keys do not cause join skew.
    """
    player_injuries = injuries.withColumnRenamed("playerid", "player_id")
    injury_counts = player_injuries.groupBy("player_id").agg(
        count_distinct(struct("season", "date", "injurysurgery")).alias("injury_count")
    )
    return (
        _get_latest_names(leaderboards, "player_name", "leaderboard_name")
        .join(
            _get_latest_names(player_injuries, "playername", "injury_name"),
            "player_id",
            "full",
        )
        .join(_summarize_careers(pitches), "player_id", "full")
        .join(injury_counts, "player_id", "left")
        .dropna(subset=["player_id"])
        .fillna(0, ["games_batted", "games_pitched", "injury_count"])
    )


def _summarize_careers(pitches: DataFrame) -> DataFrame:
    return (
        pitches.unpivot(
            ["game_pk", "game_date"], ["batter", "pitcher"], "role", "player_id"
        )
        .groupBy("player_id", "role", "game_pk")
        .agg(
            F.min("game_date").alias("first_day"), F.max("game_date").alias("last_day")
        )
        .groupBy("player_id")
        .agg(
            F.min("first_day").alias("first_game"),
            F.max("last_day").alias("last_game"),
            count_if(col("role") == "batter").alias("games_batted"),
            count_if(col("role") == "pitcher").alias("games_pitched"),
        )
    )


def _get_latest_names(df: DataFrame, name_col: str, output_col: str) -> DataFrame:
    """Return each player's latest non-null name by season, breaking ties by ascending code point order."""
    sort_key = when(col(name_col).isNotNull(), struct(bitwise_not("season"), name_col))
    return df.groupBy("player_id").agg(F.min(sort_key)[name_col].alias(output_col))
