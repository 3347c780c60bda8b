"""Batter-pitcher matchup reports: connected player pools and opponent-adjusted hit rates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scorebook.baseball import GUEST_BATTER_ID, is_hit, is_regular_season
from scorebook.operators.components import connected_components
from scorebook.operators.effects import fit_crossed_effects

# Shrinkage prior: each player gets this many additional plate appearances with an average result.
PRIOR_APPEARANCES = 100


def find_connected_pools(pitches: DataFrame) -> DataFrame:
    """Group each season's players into pools, the connected components of the regular-season matchup graph.

    The guest id is excluded because many players share it, so it would merge all pools into one.
    """
    matchups = pitches.filter(is_regular_season() & (col("batter") != GUEST_BATTER_ID))
    components = connected_components(matchups, ["game_year"], "batter", "pitcher")
    return components.toDF("game_year", "player_id", "pool_id", "pool_size")


def compute_adjusted_rates(pitches: DataFrame) -> DataFrame:
    """Compute raw and opponent-adjusted hit rates for each batter and against each pitcher."""
    outcomes = pitches.filter(is_regular_season() & col("events").isNotNull())
    rates = fit_crossed_effects(
        outcomes, "batter", "pitcher", is_hit(), PRIOR_APPEARANCES
    )
    return rates.withColumnRenamed("id", "player_id")
