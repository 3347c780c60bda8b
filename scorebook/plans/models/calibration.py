"""Detect tracker miscalibration: games where all pitchers deviate from their baselines in the same direction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    inline,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
)

from scorebook.functions.columns import median_of_logs
from scorebook.operators.joins import broadcast_if_small
from scorebook.plans.models.tracking import PLAUSIBLE_RANGES
from scorebook.storage.scratch import checkpoint

_MEASURES = list(PLAUSIBLE_RANGES)
# Cap each pitcher's weight at this many pitches, so one tired starter isn't mistaken for a bad tracker.
_MAX_PITCHER_WEIGHT = 20.0
_MIN_PITCHERS = 2
_MIN_AGREEMENT = 0.8
# Weight in the pitcher baselines for games flagged in the first pass.
_SUSPECT_WEIGHT = 0.001
# Median absolute deviation of the standard normal distribution.
_NORMAL_MAD = 0.6745


def compute_calibration_offsets(
    pitches: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Compute the ``offset`` per game and measure, relative to the same pitchers' other games.

    ``score`` is the offset in standard deviations, estimated across all games. A game is ``flagged``
    if its absolute score reaches ``threshold`` and its pitchers agree in sign. A miscalibrated game
    biases the baselines for other games, so a second pass downweights the games flagged in the first.
    Games whose pitchers appear in no other game have no baseline and are omitted.
    """
    samples = checkpoint(_aggregate_samples(pitches))
    first_pass = _score_game_offsets(samples.withColumn("trust", lit(1.0)), threshold)
    flagged_games = (
        first_pass.filter("flagged")
        .select("game_pk", lit(_SUSPECT_WEIGHT).alias("trust"))
        .distinct()
    )
    return _score_game_offsets(
        samples.join(broadcast_if_small(flagged_games), "game_pk", "left").fillna(
            1.0, ["trust"]
        ),
        threshold,
    )


def _aggregate_samples(pitches: DataFrame) -> DataFrame:
    """Count and average the pitches with in-range measurements per game, pitcher and pitch type."""
    for name, bounds in PLAUSIBLE_RANGES.items():
        pitches = pitches.filter(col(name).between(*bounds))
    means = [avg(name).alias(name) for name in _MEASURES]
    return (
        pitches.dropna(subset=["pitcher", "pitch_type"])
        .groupBy("game_pk", "pitcher", "pitch_type")
        .agg(
            F.min("game_date").alias("game_date"),
            count("*").alias("pitch_count"),
            *means,
        )
    )


def _compute_pitcher_offsets(samples: DataFrame) -> DataFrame:
    """Compute each pitcher's per-game weight and offsets from their leave-one-game-out baseline."""
    sample_weight = col("pitch_count") * col("trust")
    weighted_sums = [
        F.sum(sample_weight * col(name)).alias(f"total_{name}") for name in _MEASURES
    ]
    baselines = samples.groupBy("pitcher", "pitch_type").agg(
        count("*").alias("games"), F.sum(sample_weight).alias("total"), *weighted_sums
    )
    baseline_weight = col("total") - sample_weight
    offsets = {
        name: col(name)
        - (col(f"total_{name}") - sample_weight * col(name)) / baseline_weight
        for name in _MEASURES
    }
    precision = 1 / (1 / col("pitch_count") + 1 / baseline_weight)
    return (
        samples.join(
            broadcast_if_small(baselines.filter("games > 1").drop("games")),
            ["pitcher", "pitch_type"],
        )
        .groupBy("game_pk", "pitcher")
        .agg(
            F.min("game_date").alias("game_date"),
            F.sum("pitch_count").alias("pitch_count"),
            (1 / (1 / F.sum(precision) + 1 / _MAX_PITCHER_WEIGHT)).alias("weight"),
            *[
                _weighted_mean(offset, precision).alias(name)
                for name, offset in offsets.items()
            ],
        )
    )


def _compute_game_offsets(pitcher_offsets: DataFrame) -> DataFrame:
    """Compute the weighted mean pitcher offset and weighted fraction of positive offsets per game and measure."""
    weight = col("weight")
    measures = [
        struct(
            lit(name).alias("measure"),
            _weighted_mean(col(name), weight).alias("offset"),
            _weighted_mean((col(name) > 0).cast("double"), weight).alias("upward"),
        )
        for name in _MEASURES
    ]
    game_offsets = pitcher_offsets.groupBy("game_pk").agg(
        F.min("game_date").alias("game_date"),
        count("*").alias("pitchers"),
        F.sum("pitch_count").alias("pitch_count"),
        F.sum(weight).alias("evidence"),
        array(*measures).alias("measures"),
    )
    return game_offsets.select("*", inline("measures")).drop("measures")


def _score_game_offsets(samples: DataFrame, threshold: float) -> DataFrame:
    game_offsets = checkpoint(_compute_game_offsets(_compute_pitcher_offsets(samples)))
    signal = col("offset") * sqrt("evidence")
    noise = exp(median_of_logs(log(F.abs(signal)))) / _NORMAL_MAD
    noise_per_measure = broadcast(
        game_offsets.groupBy("measure").agg(noise.alias("noise"))
    )
    has_agreement = (col("pitchers") >= _MIN_PITCHERS) & (
        col("agreement") >= _MIN_AGREEMENT
    )
    return (
        game_offsets.join(noise_per_measure, "measure")
        .withColumn("agreement", greatest("upward", 1 - col("upward")))
        .withColumn("score", coalesce(try_divide(signal, "noise"), lit(0.0)))
        .withColumn("flagged", has_agreement & (F.abs("score") >= threshold))
        .select(
            "game_pk",
            "measure",
            "game_date",
            "pitchers",
            "pitch_count",
            "offset",
            "agreement",
            "score",
            "flagged",
        )
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.sum(value * weight) / F.sum(weight)
