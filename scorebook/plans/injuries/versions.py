"""Track announced injury report versions and the changes between versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lead, when

from scorebook.baseball import FIRST_INJURY_SEASON
from scorebook.functions.parsing import strip_quotes
from scorebook.functions.seasons import seasons_through
from scorebook.operators.sequences import with_previous_row
from scorebook.sources.injury_reports import (
    UNREADABLE_REPORT,
    injury_records,
    is_loaded,
)
from scorebook.storage.scratch import checkpoint

_REPORT_KEY = ("report_season", "team")
_STATE_COLUMNS = ("playerid", "date", "injurysurgery", "status", "returndate")


def get_announced_versions(tokens: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the announced version, if any, and its landed payload count for each run date and expected season."""
    seasons = explode(seasons_through(col("run_date"), FIRST_INJURY_SEASON))
    expected_seasons = (
        tokens.select("run_date").distinct().withColumn("season", seasons)
    )
    announced = tokens.select(
        "run_date", "season", strip_quotes(col("loaddate")).alias("loaddate")
    ).dropna()
    payload_counts = payloads.groupBy("season", "loaddate").agg(
        count("*").alias("payload_count")
    )
    return (
        expected_seasons.join(announced.distinct(), ["run_date", "season"], "left")
        .join(payload_counts, ["season", "loaddate"], "left")
        .select("run_date", "season", "loaddate", "payload_count")
        .fillna(0, subset=["payload_count"])
    )


def build_state_history(payloads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per injury state and range of consecutive versions containing it.

    ``valid_to`` is the first version without the state, or null if it is still current. Unparseable
    payloads do not count as versions, so they never close an interval.

    Each record contributes +1 at its own version and -1 at the next. These cancel out within an
    interval, so only the interval boundaries are sorted, regardless of how many versions a team has.
    """
    records = injury_records(payloads).select(
        *_REPORT_KEY, "version", "outcome", *_STATE_COLUMNS
    )
    distinct_records = checkpoint(records.distinct())
    versions = (
        distinct_records.filter(col("outcome") != UNREADABLE_REPORT)
        .select(*_REPORT_KEY, "version")
        .distinct()
    )
    next_versions = with_previous_row(versions, _REPORT_KEY, ["version"]).select(
        *_REPORT_KEY, "previous.version", col("version").alias("successor")
    )
    return (
        distinct_records.filter(is_loaded())
        .join(next_versions, [*_REPORT_KEY, "version"], "left")
        .unpivot(
            [*_REPORT_KEY, *_STATE_COLUMNS],
            ["version", "successor"],
            "switch",
            "valid_from",
        )
        .filter(col("valid_from").isNotNull())
        .groupBy(*_REPORT_KEY, *_STATE_COLUMNS, "valid_from")
        .agg(F.sum(when(col("switch") == "version", 1).otherwise(-1)).alias("change"))
        .filter(col("change") != 0)
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy(*_REPORT_KEY, *_STATE_COLUMNS).orderBy("valid_from")
            ),
        )
        .filter(col("change") > 0)
        .drop("change")
        .withColumnRenamed("report_season", "season")
    )
