"""Low-cost approximate profiling of the pitch table. Each query is one scan that shuffles only fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from scorebook.baseball import PITCH_KEY, calendar_year, has_complete_key
from scorebook.functions.columns import is_finite

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_DISTINCT_PRECISION = 14
# The quantile rank error is at most 1/2000 of a group's row count.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The count error for frequent ids is below 0.1% of the row count.
_MAX_TRACKED_IDS = 4000


def estimate_cardinalities(pitches: DataFrame) -> DataFrame:
    """Estimate distinct games, players and pitch keys per calendar year, plus a grand total with a null year."""
    distinct_exprs = {
        "games": col("game_pk"),
        "batters": col("batter"),
        "pitchers": col("pitcher"),
        "pitch_keys": when(has_complete_key(), xxhash64(*PITCH_KEY)),
    }
    yearly_sketches = pitches.groupBy(calendar_year().alias("year")).agg(
        count("*").alias("row_count"),
        *[
            hll_sketch_agg(expr, _DISTINCT_PRECISION).alias(name)
            for name, expr in distinct_exprs.items()
        ],
    )
    overall_sketches = yearly_sketches.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *[hll_union_agg(name).alias(name) for name in distinct_exprs],
    )
    sketches = yearly_sketches.unionByName(overall_sketches, allowMissingColumns=True)
    # Union each sketch with itself for determinism: an unmerged sketch's estimate depends on row order.
    estimates = [
        hll_sketch_estimate(hll_union(name, name)).alias(name)
        for name in distinct_exprs
    ]
    return sketches.select("year", "row_count", *estimates)


def estimate_speed_quantiles(pitches: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of pitch speed per season and pitch type."""
    quantiles = percentile_approx(
        "release_speed", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        pitches.filter(is_finite(col("release_speed")))
        .groupBy("game_year", "pitch_type")
        .agg(
            count("*").alias("pitch_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def estimate_frequent_batters(
    pitches: DataFrame, min_share: float = 0.0175
) -> DataFrame:
    """Return the batter ids estimated to account for at least ``min_share`` of a calendar year's pitches."""
    max_candidates = int(1 / min_share) + 1
    top_k = call_function(
        "approx_top_k", col("batter"), lit(max_candidates), lit(_MAX_TRACKED_IDS)
    )
    return (
        pitches.filter(col("batter").isNotNull())
        .groupBy(calendar_year().alias("year"))
        .agg(top_k.alias("top"), count("*").alias("year_rows"))
        .select("year", inline("top").alias("batter", "pitch_estimate"), "year_rows")
        .filter(col("pitch_estimate") >= min_share * col("year_rows"))
    )
