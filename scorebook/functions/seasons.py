"""Select the seasons to process. Uses the run date instead of the system clock so runs are reproducible."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    conv,
    lit,
    md5,
    month,
    sequence,
    substring,
    when,
)

# Before this month a season has too few games to be worth auditing.
_FIRST_AUDITED_MONTH = 5


def seasons_through(run_date: Column, first_season: int) -> Column:
    """Return an array of years from ``first_season`` through the run date's year; empty for earlier dates."""
    year = F.year(run_date).cast("bigint")
    return when(year >= first_season, sequence(lit(first_season), year)).otherwise(
        array()
    )


def last_auditable_season(run_date: Column) -> Column:
    """Return the run date's year, or the previous year for dates before May."""
    return F.year(run_date) - (month(run_date) < _FIRST_AUDITED_MONTH).cast("bigint")


def sample_audit_season(run_date: Column, first_season: int, seed: int = 0) -> Column:
    """Sample an auditable season uniformly, or return null if there is none. Deterministic per run date and seed."""
    digest = md5(concat(lit(f"{seed}:"), run_date.cast("string")))
    hash_value = conv(substring(digest, 1, 15), 16, 10).cast("bigint")
    num_seasons = last_auditable_season(run_date) - first_season + 1
    return when(num_seasons > 0, first_season + hash_value % num_seasons)
