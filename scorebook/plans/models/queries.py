"""Queries that train and apply the models on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans.defaults import CURRENT_SEASON, SEASON_START
from scorebook.plans.models.calibration import compute_calibration_offsets
from scorebook.plans.models.hit_probability import score_batted_balls
from scorebook.plans.models.injury_duration import predict_days_out
from scorebook.plans.models.injury_risk import score_outings
from scorebook.plans.models.pitch_type import classify_pitches
from scorebook.sources.dataset import read_table


def hit_probability_model(
    spark: SparkSession, data_dir: str, cutoff: date = SEASON_START
) -> DataFrame:
    """Predict hit probability from launch speed and angle for the latest season's batted balls.

    Trained on earlier seasons only. Comparing it with ``is_hit`` separates contact quality from luck.
    """
    return score_batted_balls(read_table(spark, data_dir, "pitches"), cutoff)


def pitch_type_model(
    spark: SparkSession, data_dir: str, cutoff: date = SEASON_START
) -> DataFrame:
    """Predict pitch type from speed, spin and movement for unlabelled and new pitches.

    Trained on earlier seasons only. Predictions impute missing labels, and mismatches flag suspect ones.
    """
    return classify_pitches(read_table(spark, data_dir, "pitches"), cutoff)


def injury_duration_model(
    spark: SparkSession, data_dir: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Predict the days missed for each injury in the current season.

    Trained on injury types and player positions from earlier seasons.
    """
    return predict_days_out(read_table(spark, data_dir, "injuries"), season)


def injury_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = SEASON_START
) -> DataFrame:
    """Predict the probability of injury within three weeks of each outing in the latest season.

    Trained on workload, rest, velocity loss and injury history from earlier seasons.
    """
    return score_outings(
        read_table(spark, data_dir, "pitches"),
        read_table(spark, data_dir, "injuries"),
        cutoff,
    )


def tracking_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag games whose measurements are shifted for all pitchers, suggesting a miscalibrated tracker.

    Returns one row per game and measurement. These games have correct counts, so other audits miss them.
    """
    return compute_calibration_offsets(read_table(spark, data_dir, "pitches"))
