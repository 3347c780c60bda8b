"""Estimate hit probability for batted balls using kernel regression on launch speed and angle.

Training is a single aggregation onto a fixed grid of about 5,000 cells, regardless of input
size. Smoothing and bandwidth selection then use only that grid.
"""

from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if, floor

from scorebook.baseball import PITCH_KEY, is_hit, is_in_play
from scorebook.functions.columns import clamp, is_finite

# Bin centres, in miles per hour and degrees. Out-of-range values are clamped to the edge bins.
_SPEED_BINS = range(20, 131, 2)
_ANGLE_BINS = range(-90, 91, 2)
# At least one bin wide: duplicate rows leak into cross-validation and would always favour a narrower bandwidth.
_BANDWIDTHS = (2.0, 3.0, 4.5, 7.0, 10.0)
# Pseudocount added to each cell at the overall hit rate, to stabilize estimates in sparse regions.
_PRIOR_BALLS = 0.5


def score_batted_balls(pitches: DataFrame, cutoff: date) -> DataFrame:
    """Train on batted balls before ``cutoff`` and predict ``hit_probability`` for those on or after it."""
    has_measurements = is_finite(col("launch_speed")) & is_finite(col("launch_angle"))
    batted_balls = pitches.filter(
        is_in_play() & col("events").isNotNull() & has_measurements
    ).withColumn("is_hit", is_hit())
    batted_balls = batted_balls.withColumn(
        "cell",
        _bin_index("launch_speed", _SPEED_BINS) * len(_ANGLE_BINS)
        + _bin_index("launch_angle", _ANGLE_BINS),
    )
    grid = _fit_grid(batted_balls.filter(col("game_date") < cutoff))
    return (
        batted_balls.filter(col("game_date") >= cutoff)
        .join(broadcast(grid), "cell")
        .select(*PITCH_KEY, "launch_speed", "launch_angle", "is_hit", "hit_probability")
    )


def _bin_index(name: str, centres: range) -> Column:
    return floor(
        (clamp(col(name), centres[0], centres[-1]) - centres[0]) / centres.step + 0.5
    )


def _fit_grid(training: DataFrame) -> DataFrame:
    ball_counts, hit_counts = np.zeros((2, len(_SPEED_BINS), len(_ANGLE_BINS)))
    for cell, ball_count, hit_count in (
        training.groupBy("cell").agg(count("*"), count_if("is_hit")).collect()
    ):
        ball_counts.flat[cell], hit_counts.flat[cell] = ball_count, hit_count
    fits = (
        _smooth(ball_counts, hit_counts, *bandwidths)
        for bandwidths in product(_BANDWIDTHS, repeat=2)
    )
    _, probabilities = min(fits, key=lambda fit: fit[0])
    grid = pa.table(
        {
            "cell": np.arange(probabilities.size),
            "hit_probability": probabilities.ravel(),
        }
    )
    return training.sparkSession.createDataFrame(grid)


def _smooth(
    ball_counts: np.ndarray,
    hit_counts: np.ndarray,
    speed_bandwidth: float,
    angle_bandwidth: float,
) -> tuple[float, np.ndarray]:
    """Return the leave-one-out squared error and the smoothed hit probability for each cell."""
    speed_kernel = _gaussian_kernel(_SPEED_BINS, speed_bandwidth)
    angle_kernel = _gaussian_kernel(_ANGLE_BINS, angle_bandwidth)
    smoothed_balls = speed_kernel @ ball_counts @ angle_kernel + _PRIOR_BALLS
    smoothed_hits = speed_kernel @ hit_counts @ angle_kernel + _PRIOR_BALLS * (
        hit_counts.sum() + 1
    ) / (ball_counts.sum() + 2)
    leave_one_out_counts = np.maximum(smoothed_balls - 1, _PRIOR_BALLS)
    squared_error = (
        hit_counts * (1 - (smoothed_hits - 1) / leave_one_out_counts) ** 2
        + (ball_counts - hit_counts) * (smoothed_hits / leave_one_out_counts) ** 2
    )
    return float(squared_error.sum()), smoothed_hits / smoothed_balls


def _gaussian_kernel(centres: range, bandwidth: float) -> np.ndarray:
    return np.exp(-0.5 * (np.subtract.outer(centres, centres) / bandwidth) ** 2)
