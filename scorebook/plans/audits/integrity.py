"""Integrity checks on the stored tables that need no external reference data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    trim,
    try_add,
    when,
    year,
)

from scorebook.baseball import (
    FIRST_INJURY_SEASON,
    GAME_TYPES,
    PITCH_COLUMNS,
    PITCH_KEY,
    calendar_year,
    has_complete_key,
    is_hit,
    is_in_play,
)
from scorebook.operators.checks import audit_rules
from scorebook.operators.joins import (
    broadcast_if_small,
    prefilter_by_ids,
    null_safe_semi_join,
)
from scorebook.operators.keys import duplicate_keys
from scorebook.operators.sequences import find_sequence_gaps
from scorebook.storage.table import Table

# Pitch results after which the plate appearance can continue, grouped by their effect on the count.
_BALLS = ("ball", "blocked_ball", "pitchout")
_STRIKES = (
    "called_strike",
    "swinging_strike",
    "swinging_strike_blocked",
    "foul_tip",
    "foul_bunt",
    "missed_bunt",
)
_FOUL = "foul"


def find_duplicate_pitches(pitches_df: DataFrame) -> DataFrame:
    """Return the duplicate keys with their distinct row count, ``variants``; 1 means exact duplicates.

    Duplicates are first identified from the three key columns, so only their rows are compared in full.
    """
    duplicate_keys_df = broadcast_if_small(
        duplicate_keys(pitches_df, PITCH_KEY).select(*PITCH_KEY)
    )
    variants_df = (
        null_safe_semi_join(pitches_df, duplicate_keys_df)
        .groupBy(*PITCH_COLUMNS)
        .count()
    )
    return variants_df.groupBy(*PITCH_KEY).agg(
        F.sum("count").alias("copies"),
        count("*").alias("variants"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
    )


def find_duplicates_since_version(pitches_table: Table, version: int) -> DataFrame:
    """Return the duplicate keys that have rows written after ``version``, counted in ``new_copies``.

    Only games with new rows are shuffled, so this can run after every load even when a full
    audit of the table would be too expensive.
    """
    new_keys_df = pitches_table.read_written_after(version).select(*PITCH_KEY)
    duplicate_keys_df = duplicate_keys(
        prefilter_by_ids(pitches_table.read(), "game_pk", new_keys_df), PITCH_KEY
    )
    return (
        duplicate_keys_df.unionByName(new_keys_df, allowMissingColumns=True)
        .groupBy(*PITCH_KEY)
        .agg(
            F.max("copies").alias("copies"),
            count_if(col("copies").isNull()).alias("new_copies"),
        )
        .filter(col("copies").isNotNull() & (col("new_copies") > 0))
    )


def classify_duplicates_by_day(pitches_df: DataFrame) -> DataFrame:
    """Classify each day by its duplicates: ``loaded_twice``, ``games_resent``, ``stray_repeats`` or ``clean``.

    A game counts as duplicated if more than half of its complete keys for that day are duplicates.
    """
    is_duplicated_game = col("duplicate_keys") * 2 > col("keys")
    status = (
        when(bool_and(is_duplicated_game), "loaded_twice")
        .when(bool_or(is_duplicated_game), "games_resent")
        .when(F.sum("duplicate_keys") > 0, "stray_repeats")
        .otherwise("clean")
    )
    return (
        pitches_df.filter(has_complete_key())
        .groupBy("game_date", *PITCH_KEY)
        .count()
        .groupBy("game_date", "game_pk")
        .agg(
            count("*").alias("keys"), count_if(col("count") > 1).alias("duplicate_keys")
        )
        .groupBy("game_date")
        .agg(
            count("*").alias("games"),
            count_if(is_duplicated_game).alias("doubled_games"),
            F.sum("duplicate_keys").alias("duplicate_keys"),
            status.alias("status"),
        )
    )


def find_incomplete_appearances(pitches_df: DataFrame) -> DataFrame:
    """Return plate appearances without a result. Their final pitch is missing, which leaves no sequence gap."""
    return (
        pitches_df.filter(col("at_bat_number").isNotNull())
        .groupBy("game_pk", "at_bat_number")
        .agg(
            F.max("game_date").alias("game_date"),
            F.min("batter").alias("batter"),
            F.max("pitch_number").alias("last_pitch_number"),
            count("events").alias("results"),
        )
        .filter(col("results") == 0)
        .drop("results")
    )


def find_invalid_ball_strike_counts(pitches_df: DataFrame) -> DataFrame:
    """Return the pitches whose ball-strike count is ``impossible``, or ``unexpected`` given the previous pitch.

    Each row yields its own count and the expected count for the next pitch, so a single aggregation
    by key can compare them. Duplicate keys use the minimum of each column.
    """
    balls = col("balls")
    strikes = col("strikes")
    result = col("description")
    is_valid_count = balls.between(0, 3) & strikes.between(0, 2)
    adds_strike = result.isin(*_STRIKES) | ((result == _FOUL) & (strikes < 2))
    initial_count = when(col("pitch_number") == 1, 0)
    keyed_df = pitches_df.filter(has_complete_key())
    actual_df = keyed_df.select(
        *PITCH_KEY,
        "game_date",
        balls,
        strikes,
        initial_count.alias("expected_balls"),
        initial_count.alias("expected_strikes")
    )
    expected_df = keyed_df.filter(
        is_valid_count & result.isin(*_BALLS, *_STRIKES, _FOUL)
    ).select(
        "game_pk",
        "at_bat_number",
        try_add("pitch_number", lit(1)).alias("pitch_number"),
        (balls + result.isin(*_BALLS).cast("int")).alias("expected_balls"),
        (strikes + adds_strike.cast("int")).alias("expected_strikes"),
    )
    is_unexpected = (balls != col("expected_balls")) | (
        strikes != col("expected_strikes")
    )
    return (
        actual_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy(*PITCH_KEY)
        .agg(
            *[
                F.min(name).alias(name)
                for name in actual_df.columns
                if name not in PITCH_KEY
            ]
        )
        .withColumn(
            "fault",
            when(~is_valid_count, "impossible").when(is_unexpected, "unexpected"),
        )
        .filter(col("fault").isNotNull())
    )


def find_pitch_sequence_gaps(pitches_df: DataFrame) -> DataFrame:
    """Return the ranges of plate appearances missing from a game, and of pitches missing from an appearance."""
    at_bat_gaps_df = find_sequence_gaps(
        pitches_df, ["game_pk"], "at_bat_number"
    ).withColumn("level", lit("at_bat"))
    pitch_gaps_df = find_sequence_gaps(
        pitches_df.filter(col("at_bat_number") >= 1),
        ["game_pk", "at_bat_number"],
        "pitch_number",
    )
    gaps_df = pitch_gaps_df.withColumn("level", lit("pitch")).unionByName(
        at_bat_gaps_df, allowMissingColumns=True
    )
    return gaps_df.select("game_pk", "level", "at_bat_number", "gap_from", "gap_to")


def count_pitch_rule_violations(pitches_df: DataFrame) -> DataFrame:
    """Count daily violations of each rule that the counts and reconciliations depend on."""
    rules = {
        "key_complete": has_complete_key(),
        "year_matches_date": col("game_year") == calendar_year(),
        "known_game_type": col("game_type").isin(*GAME_TYPES),
        "batter_present": col("batter").isNotNull(),
        "hit_is_in_play": when(is_hit(), is_in_play()).otherwise(True),
    }
    return audit_rules(pitches_df, ["game_date"], rules)


def count_injury_rule_violations(injuries_df: DataFrame) -> DataFrame:
    """Count the rows per season that would distort injury spells and durations. Null dates pass the ordering rule."""
    date_outlier_flags = [
        F.abs(year(name) - col("season")) > 2
        for name in ("date", "retrodate", "eligibledate", "returndate")
    ]
    violations = {
        "player_present": col("playerid").isNull(),
        "date_present": col("date").isNull(),
        "kind_is_trimmed": col("injurysurgery") != trim("injurysurgery"),
        "return_follows_injury": col("returndate") < col("date"),
        "dates_near_season": greatest(*date_outlier_flags),
    }
    return audit_rules(
        injuries_df,
        ["season"],
        {rule: ~violation.eqNullSafe(True) for rule, violation in violations.items()},
    )


def find_missing_seasons(injuries_df: DataFrame, last_season: int) -> DataFrame:
    """Return the expected seasons through ``last_season`` that have no injury records."""
    expected_df = injuries_df.sparkSession.range(
        FIRST_INJURY_SEASON, last_season + 1
    ).toDF("season")
    return expected_df.join(
        injuries_df.select("season").distinct(), "season", "left_anti"
    )
