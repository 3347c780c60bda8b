"""Entry points that run the reports against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scorebook.baseball import FIRST_INJURY_SEASON, REGULAR_SEASON, TABLE_KEYS
from scorebook.plans.audits.controls import extract_latest_leaderboards
from scorebook.plans.defaults import LAST_FULL_SEASON, RUN_DATE
from scorebook.plans.loading.deliveries import publish_deliveries
from scorebook.plans.reports import (
    availability,
    batting,
    estimates,
    matchups,
    pitches,
    pitching,
    players,
    statements,
)
from scorebook.sources.dataset import read_feed, read_table, read_all_columns
from scorebook.warehouse import Warehouse


def pitches_in_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 7, 14),
    last_day: date = date(2023, 10, 27),
) -> DataFrame:
    """Return the stored pitches in an inclusive date range, with all columns."""
    return pitches.filter_by_date_range(
        read_all_columns(spark, data_dir, "pitches"), first_day, last_day
    )


def loaded_dates(
    spark: SparkSession,
    data_dir: str,
    year: int = LAST_FULL_SEASON,
    game_type: str = REGULAR_SEASON,
) -> DataFrame:
    """List the loaded game dates: overall, for a season, for a game type, and for both.

    Returns one row per ``scope`` and date, in ascending order.
    """
    scopes = {
        "all": pitches.in_scope(),
        "year": pitches.in_scope(year=year),
        "type": pitches.in_scope(game_type=game_type),
        "year_type": pitches.in_scope(year, game_type),
    }
    return pitches.get_game_dates_by_scope(
        read_table(spark, data_dir, "pitches"), scopes
    )


def pitches_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regular-season pitches per season.

    The yearly audit reconciles these counts, so duplicate rows are included.
    """
    return pitches.count_by_year(read_table(spark, data_dir, "pitches"))


def sql_over_tables(
    spark: SparkSession,
    data_dir: str,
    game_type: str = REGULAR_SEASON,
    first_season: int = FIRST_INJURY_SEASON,
) -> DataFrame:
    """Count pitches seen by batters with and without an injury that season, using SQL.

    Serves as an example of running a custom parameterized query.
    """
    tables = {name: read_table(spark, data_dir, name) for name in TABLE_KEYS}
    parameters = {"game_type": game_type, "first_season": first_season}
    return statements.run_statement(
        spark, tables, statements.PITCHES_SEEN_BY_INJURED, parameters
    )


def query_held_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pitches found only in quarantine for each game with a quarantined delivery, using SQL.

    Serves as an example of querying stored, quarantine and report tables together.
    """
    warehouse = Warehouse.scratch(spark).with_pitches(data_dir)
    publish_deliveries(warehouse, read_feed(spark, data_dir))
    return statements.query_warehouse(warehouse, statements.PITCHES_ONLY_IN_QUARANTINE)


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a table of all player ids with their names, career spans and injury counts.

    No source provides a player list, and without one the reports can only show ids.
    """
    warehouse = Warehouse.scratch(spark)
    leaderboards = extract_latest_leaderboards(
        warehouse, read_table(spark, data_dir, "leader_pages")
    )
    table = warehouse.table("players")
    table.overwrite(
        players.build_player_directory(
            *[read_table(spark, data_dir, name) for name in TABLE_KEYS], leaderboards
        )
    )
    return table.read()


def batter_season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count balls in play and hits per batter and regular season.

    The batter audit reconciles these counts, so duplicate rows are included.
    """
    return batting.compute_season_counts(read_table(spark, data_dir, "pitches"))


def plate_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per plate appearance with its players, date, outcome and pitch sequence.

    Duplicate pitches are counted once.
    """
    return batting.build_plate_appearances(read_table(spark, data_dir, "pitches"))


def season_hit_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten batters by hits for each regular season, including ties.

    Duplicate hits are counted once, and the shared guest id is excluded.
    """
    return batting.rank_hit_leaders(read_table(spark, data_dir, "pitches"))


def batter_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's hits per plate appearance over a rolling 30-day window.

    Returns one row per batter and date with a completed plate appearance.
    """
    return batting.compute_rolling_hit_rates(read_table(spark, data_dir, "pitches"))


def pitcher_arsenal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pitcher's pitch usage, speed and spin rate by season.

    Returns one row per pitcher, season and pitch type.
    """
    return pitching.summarize_arsenal(read_table(spark, data_dir, "pitches"))


def matchup_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into pools connected directly or transitively by a season's matchups.

    Returns one row per season and player. Pools share no opponents, so rates are not comparable across pools.
    """
    return matchups.find_connected_pools(read_table(spark, data_dir, "pitches"))


def opponent_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates for batters and against pitchers, adjusted for opponent quality.

    Returns one row per player and role. Rates based on few appearances shrink toward the league average.
    """
    return matchups.compute_adjusted_rates(read_table(spark, data_dir, "pitches"))


def injury_spells(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge each player's injuries into continuous absence intervals.

    Summing the merged intervals avoids double-counting days on which injuries overlap.
    """
    return availability.merge_injury_spells(
        read_table(spark, data_dir, "injuries"), run_date
    )


def return_from_injury(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay between a player's reported return and their next game.

    Returns one row per return with the first game on or after that date, or nulls if there is none yet.
    """
    return availability.find_first_games_after_return(
        *_read_pitches_and_injuries(spark, data_dir)
    )


def played_while_injured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games in which a player appeared while reported as injured.

    Returns one row per absence and game. Each row indicates an error in the pitch or injury table.
    """
    return availability.find_games_while_injured(
        *_read_pitches_and_injuries(spark, data_dir)
    )


def workload_before_injury(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's workload over the one-week and four-week windows before an injury.

    Returns one row per pitcher and injury date, with the last outing before that date.
    """
    return availability.compute_pre_injury_workloads(
        *_read_pitches_and_injuries(spark, data_dir)
    )


def approx_season_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of games, batters, pitchers and pitch keys, per year and overall.

    A row count far above the key count reveals duplicates without the shuffle that the exact audit needs.
    """
    return estimates.estimate_cardinalities(read_table(spark, data_dir, "pitches"))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of pitch speed per season and pitch type.

    A shift between seasons suggests a change in the tracking systems.
    """
    return estimates.estimate_speed_quantiles(read_table(spark, data_dir, "pitches"))


def approx_frequent_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batter ids that account for about 2% or more of a year's pitches.

    In a full league no real player sees that many, so these are shared or placeholder ids.
    """
    return estimates.estimate_frequent_batters(read_table(spark, data_dir, "pitches"))


def _read_pitches_and_injuries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "pitches"), read_table(
        spark, data_dir, "injuries"
    )
