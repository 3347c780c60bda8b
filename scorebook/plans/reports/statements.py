"""Run user-supplied SQL against the tables."""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from scorebook.warehouse import Warehouse

# Pre-aggregate pitches per batter so that frequent batters do not skew the join.
PITCHES_SEEN_BY_INJURED = """
    WITH seen AS (
        SELECT game_year, batter, count(*) AS pitch_count
        FROM pitches
        WHERE game_type = :game_type AND game_year >= :first_season AND batter IS NOT NULL
        GROUP BY game_year, batter
    ),
    hurt AS (SELECT DISTINCT season, playerid FROM injuries)
    SELECT game_year, playerid IS NOT NULL AS injured, count(*) AS batters, sum(pitch_count) AS pitch_count
    FROM seen LEFT JOIN hurt ON season = game_year AND playerid = batter
    GROUP BY game_year, injured
"""

# Join inputs are aggregated to distinct keys or games first, so duplicate rows do not cause fan-out.
PITCHES_ONLY_IN_QUARANTINE = """
    WITH deliveries AS (
        SELECT game_pk, count(*) AS held_deliveries, max(landed_at) AS last_held_at
        FROM reports_deliveries
        WHERE NOT published
        GROUP BY game_pk
    ),
    sightings AS (
        SELECT game_pk, at_bat_number, pitch_number, true AS is_held FROM quarantine_deliveries
        UNION ALL
        SELECT game_pk, at_bat_number, pitch_number, false FROM published_pitches
        UNION ALL
        SELECT game_pk, at_bat_number, pitch_number, false FROM pitches SEMI JOIN deliveries USING (game_pk)
    ),
    pitch_keys AS (
        SELECT
            game_pk, count_if(is_held) AS held_rows, bool_and(is_held) AS is_only_held,
            at_bat_number IS NOT NULL AND pitch_number IS NOT NULL AS is_complete
        FROM sightings
        GROUP BY game_pk, at_bat_number, pitch_number
    ),
    games AS (
        SELECT
            game_pk, sum(held_rows) AS held_rows, count_if(is_complete) AS held_keys,
            count_if(is_complete AND is_only_held) AS missing_keys
        FROM pitch_keys
        WHERE held_rows > 0
        GROUP BY game_pk
    )
    SELECT * FROM deliveries JOIN games USING (game_pk)
"""


def query_warehouse(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL against the current data in ``Warehouse.stored_tables``, listing files only for referenced tables."""
    tokens = set(re.findall(r"\w+", f"{statement} {parameters}".lower()))
    referenced_tables = {
        name: table.read()
        for name, table in warehouse.stored_tables().items()
        if name.lower() in tokens
    }
    return run_statement(warehouse.spark, referenced_tables, statement, parameters)


def run_statement(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``tables`` by name as temporary views in the session and run a SQL statement.

    Values in ``parameters`` are bound to ``:name`` markers as literals, so they are never interpreted as SQL.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))
