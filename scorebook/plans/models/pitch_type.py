"""Classify pitch types from tracking data using Gaussian naive Bayes. Training is a single aggregation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    log,
    pmod,
    stddev_pop,
    struct,
    transform,
    xxhash64,
)

from scorebook.baseball import PITCH_KEY
from scorebook.functions.columns import clamp, is_finite
from scorebook.plans.models.tracking import PLAUSIBLE_RANGES
from scorebook.storage.scratch import checkpoint

# Send class parameters to tasks in blocks of about this many types, to bound the size of each scalar subquery.
_TYPES_PER_BLOCK = 4096
# Cap each feature's z-score so that one measurement error cannot dominate the other three features.
_MAX_DEVIATIONS = 6.0
# Minimum within-class standard deviation, as a fraction of the measurement's plausible range.
_MIN_SPREAD = 0.01
_FEATURES = {name: f"_{name}" for name in PLAUSIBLE_RANGES}


def classify_pitches(pitches: DataFrame, cutoff: date) -> DataFrame:
    """Train on labelled pitches before ``cutoff`` and return ``predicted_type`` for all other measured pitches."""
    for name in PLAUSIBLE_RANGES:
        pitches = pitches.filter(is_finite(col(name)))
    pitches = pitches.withColumns(
        {feature: _feature(name) for name, feature in _FEATURES.items()}
    )
    is_training = (col("game_date") < cutoff) & col("pitch_type").isNotNull()
    distributions = checkpoint(_fit_type_distributions(pitches.filter(is_training)))
    to_classify = pitches.filter(~is_training)
    type_count = distributions.count()
    if not type_count and not to_classify.isEmpty():
        raise ValueError(
            f"no pitch before {cutoff} has both a type and measurements to learn from"
        )

    block_count = type_count // _TYPES_PER_BLOCK + 1
    block_id = pmod(xxhash64("pitch_type"), block_count)
    blocks = {
        f"_types_{index}": distributions.filter(block_id == index)
        .agg(collect_list(struct("*")))
        .scalar()
        for index in range(block_count)
    }
    prediction = array_max(
        array(*[array_max(transform(name, _with_log_odds)) for name in blocks])
    )
    return to_classify.withColumns(blocks).select(
        *PITCH_KEY, "pitch_type", prediction["type"].alias("predicted_type")
    )


def _feature(name: str) -> Column:
    value = clamp(col(name), *PLAUSIBLE_RANGES[name])
    # Horizontal movement is mirrored for left-handers, so only its magnitude indicates the pitch type.
    return F.abs(value) if name == "pfx_x" else value


def _fit_type_distributions(training: DataFrame) -> DataFrame:
    """Fit each type's feature means, squared-distance coefficients and log score at the means (``base_odds``)."""
    base_log_score, moments = log(count("*")), []
    for name, (low, high) in PLAUSIBLE_RANGES.items():
        stddev = greatest(stddev_pop(_FEATURES[name]), lit(_MIN_SPREAD * (high - low)))
        moments += [
            avg(_FEATURES[name]).alias(f"{name}_mean"),
            (0.5 / stddev**2).alias(f"{name}_cost"),
        ]
        base_log_score -= log(stddev)
    return training.groupBy("pitch_type").agg(
        base_log_score.alias("base_odds"), *moments
    )


def _with_log_odds(kind: Column) -> Column:
    """Score a pitch against one type, using cheap arithmetic because Spark interprets this per pitch and type."""
    log_score = kind["base_odds"]
    for name, feature in _FEATURES.items():
        distance = col(feature) - kind[f"{name}_mean"]
        log_score -= least(
            distance * distance * kind[f"{name}_cost"], lit(_MAX_DEVIATIONS**2 / 2)
        )
    return struct(log_score.alias("odds"), kind["pitch_type"].alias("type"))
