"""Schemas, keys and metric definitions for the pitch and injury tables."""

from pyspark.sql import Column
from pyspark.sql.functions import col, year

PITCH_COLUMNS = {
    "game_pk": "bigint",
    "at_bat_number": "bigint",
    "pitch_number": "bigint",
    "game_date": "date",
    "game_year": "bigint",
    "game_type": "string",
    "batter": "bigint",
    "description": "string",
    "events": "string",
    "pitcher": "bigint",
    "bat_team": "string",
    "inning": "bigint",
    "balls": "bigint",
    "strikes": "bigint",
    "pitch_type": "string",
    "release_speed": "double",
    "release_spin_rate": "double",
    "pfx_x": "double",
    "pfx_z": "double",
    "plate_x": "double",
    "plate_z": "double",
    "launch_speed": "double",
    "launch_angle": "double",
    "des": "string",
}
PITCH_KEY = ("game_pk", "at_bat_number", "pitch_number")

INJURY_COLUMNS = {
    "playerid": "bigint",
    "season": "bigint",
    "date": "date",
    "injurysurgery": "string",
    "retrodate": "date",
    "eligibledate": "date",
    "returndate": "date",
    "loaddate": "timestamp_ntz",
    "playername": "string",
    "pos": "string",
    "status": "string",
    "team_code": "string",
    "latestupdate": "string",
}
INJURY_KEY = ("playerid", "season", "date", "injurysurgery")

# The logical key of each stored table. Keys are audited after loading, never enforced.
TABLE_KEYS = {"pitches": PITCH_KEY, "injuries": INJURY_KEY}

REGULAR_SEASON = "R"
# Regular season, spring training and the four playoff series.
GAME_TYPES = ("R", "S", "F", "D", "L", "W")
# Plate appearance outcomes that count as a hit.
HIT_EVENTS = ("single", "double", "triple", "home_run")
# Placeholder batter id shared by guest players across all teams.
GUEST_BATTER_ID = 100000

FIRST_INJURY_SEASON = 2020
# Published batter counts for earlier seasons are known to differ from the pitch data.
FIRST_AUDITED_SEASON = 2017


def is_regular_season() -> Column:
    return col("game_type") == REGULAR_SEASON


def is_in_play() -> Column:
    return col("description") == "hit_into_play"


def is_hit() -> Column:
    return col("events").isin(*HIT_EVENTS)


# Maps each leaderboard metric name to the predicate selecting the pitches it counts.
BATTER_METRICS = {"b_hit_into_play": is_in_play, "hit": is_hit}


def has_complete_key() -> Column:
    """Return true if all key columns are non-null. Pitches with an incomplete key can't be matched."""
    return (
        col("game_pk").isNotNull()
        & col("at_bat_number").isNotNull()
        & col("pitch_number").isNotNull()
    )


def calendar_year() -> Column:
    """Return the year of ``game_date``, which may differ from an incorrect ``game_year``."""
    return year("game_date").cast("bigint")
