"""Basic queries on the pitch table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    lit,
    when,
)

from scorebook.baseball import is_regular_season


def filter_by_date_range(
    pitches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the pitches in an inclusive date range, with all columns."""
    return pitches.filter(col("game_date").between(first_day, last_day))


def count_by_year(pitches: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Count regular-season pitches by ``game_year`` and any extra grouping columns, including duplicates."""
    return (
        pitches.filter(is_regular_season())
        .groupBy("game_year", *extra_group_cols)
        .agg(count("*").alias("pitch_count"))
    )


def in_scope(year: int | None = None, game_type: str | None = None) -> Column:
    """Build a predicate on season and game type. A filter is skipped only when its argument is None."""
    predicate = lit(True)
    if year is not None:
        predicate &= col("game_year") == year
    if game_type is not None:
        predicate &= col("game_type") == game_type
    return predicate


def get_game_dates(
    pitches: DataFrame, year: int | None = None, game_type: str | None = None
) -> DataFrame:
    """Return distinct game dates in ascending order, optionally filtered by season and game type."""
    return (
        pitches.filter(in_scope(year, game_type))
        .select("game_date")
        .distinct()
        .orderBy("game_date")
    )


def get_game_dates_by_scope(
    pitches: DataFrame, scopes: Mapping[str, Column]
) -> DataFrame:
    """Return the distinct game dates for each named scope, using a single scan."""
    matched_scopes = array(
        *[when(bool_or(predicate), name) for name, predicate in scopes.items()]
    )
    scopes_by_date = pitches.groupBy("game_date").agg(
        array_compact(matched_scopes).alias("scopes")
    )
    return scopes_by_date.select(explode("scopes").alias("scope"), "game_date").orderBy(
        "scope", "game_date"
    )
