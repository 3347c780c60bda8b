"""Tests that models outperform naive baselines on holdout data without label leakage."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, explode, lit, when

from scorebook.baseball import is_hit, is_in_play
from scorebook.plans.defaults import SEASON_START
from scorebook.plans.models import queries
from scorebook.plans.models.calibration import compute_calibration_offsets
from scorebook.plans.models.hit_probability import score_batted_balls
from scorebook.plans.models.injury_duration import predict_days_out
from scorebook.plans.models.injury_risk import FEATURES, build_outing_features
from scorebook.plans.models.pitch_type import classify_pitches
from scorebook.plans.reports.queries import opponent_adjusted_rates
from scorebook.sources.dataset import read_table
from tests.support import assert_same_rows, build_table_df, get_sample_data_dir, values


@pytest.fixture
def pitches(spark, sample_dir):
    return read_table(spark, sample_dir, "pitches")


def overwrite_holdout_column(df, column, value):
    """Return the DataFrame with `column` set to `value` for rows in the holdout season."""
    return df.withColumn(
        column, when(col("game_date") >= SEASON_START, value).otherwise(col(column))
    )


@pytest.mark.parametrize("copies", [1, 20])
def test_hit_probability_model_beats_base_rate(pitches, copies):
    repeated = pitches.withColumn("copy", explode(lit(list(range(copies)))))
    scored = score_batted_balls(repeated, SEASON_START).toPandas()
    base_rate = (
        pitches.where(is_in_play() & (col("game_date") < SEASON_START))
        .agg(avg(is_hit().cast("int")))
        .first()[0]
    )
    assert ((scored.hit_probability - scored.is_hit) ** 2).mean() < 0.75 * (
        (base_rate - scored.is_hit) ** 2
    ).mean()


def test_hit_probability_model_ignores_holdout_labels(pitches):
    relabeled = overwrite_holdout_column(
        pitches, "events", when(col("events").isNotNull(), "single")
    )
    assert_same_rows(
        *[
            score_batted_balls(df, SEASON_START).drop("is_hit")
            for df in (pitches, relabeled)
        ]
    )


def test_pitch_type_model_is_accurate_and_classifies_unlabeled_pitches(pitches):
    predicted = classify_pitches(pitches, SEASON_START).toPandas()
    labeled = predicted.dropna(subset="pitch_type")
    assert (labeled.predicted_type == labeled.pitch_type).mean() > 0.95
    assert len(predicted) > len(labeled) and set(predicted.predicted_type) <= set(
        labeled.pitch_type
    )


def test_pitch_type_model_learns_all_classes_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("scorebook.plans.models.pitch_type._TYPES_PER_BLOCK", 16)
    movement = {"release_speed": 90.0, "pfx_x": 0.0, "pfx_z": 0.0}
    samples = [
        {**movement, "pitch_type": f"T{i}", "release_spin_rate": 100.0 + 90 * i}
        for i in range(40)
    ]
    rows = [
        {**sample, "game_date": date(year, 7, 1)}
        for sample in samples
        for year in (2022, 2023, 2024)
    ]
    predicted = values(
        classify_pitches(build_table_df(spark, "pitches", *rows), SEASON_START),
        "pitch_type",
        "predicted_type",
    )
    assert predicted == sorted((sample["pitch_type"],) * 2 for sample in samples)


def test_pitch_type_model_ignores_holdout_labels(pitches):
    relabeled = overwrite_holdout_column(pitches, "pitch_type", "XX")
    assert_same_rows(
        *[
            classify_pitches(df, SEASON_START).drop("pitch_type")
            for df in (pitches, relabeled)
        ]
    )


def test_pitch_type_model_raises_without_training_data(pitches):
    with pytest.raises(ValueError, match="to learn from"):
        classify_pitches(pitches, date(2000, 1, 1))


def test_injury_duration_model_beats_median_and_ignores_holdout_labels(
    spark, sample_dir
):
    injuries = read_table(spark, sample_dir, "injuries")
    predicted = predict_days_out(injuries, 2024)
    labeled = predicted.toPandas().dropna(subset="days_out")
    training = injuries.where("season < 2024 AND returndate > date")
    median = training.agg(F.median(datediff("returndate", "date"))).first()[0]
    assert (labeled.predicted_days - labeled.days_out).abs().mean() < 0.6 * (
        median - labeled.days_out
    ).abs().mean()

    masked_return_date = when(col("season") < 2024, col("returndate"))
    predicted_masked = predict_days_out(
        injuries.withColumn("returndate", masked_return_date), 2024
    )
    assert_same_rows(
        *[
            df.select("injurysurgery", "pos", "predicted_days").distinct()
            for df in (predicted, predicted_masked)
        ]
    )


def test_injury_risk_model_auc_and_calibration_on_holdout_season(spark):
    scored = (
        queries.injury_risk_model(spark, get_sample_data_dir("sf0.1"))
        .toPandas()
        .dropna(subset="injured_soon")
    )
    pos_scores, neg_scores = (
        scored.injury_risk[scored.injured_soon == label].to_numpy()
        for label in (True, False)
    )
    assert np.greater.outer(pos_scores, neg_scores).mean() > 0.65
    assert scored.injury_risk.mean() == pytest.approx(
        len(pos_scores) / len(scored), abs=0.03
    )


def test_outing_features_are_point_in_time_correct(spark):
    def build_outing(day_offset, pitch_count, speed):
        pitch = {
            "game_date": date(2024, 5, 1) + timedelta(days=day_offset),
            "pitch_type": "FF",
            "release_speed": speed,
        }
        return [{**pitch, "pitch_number": number} for number in range(pitch_count)]

    pitches = build_table_df(
        spark,
        "pitches",
        *build_outing(0, 3, 95.0) * 2,
        *build_outing(7, 2, 93.0),
        *build_outing(90, 1, 999.9),
    )
    injuries = build_table_df(
        spark, "injuries", {"date": date(2024, 5, 29), "loaddate": datetime(2024, 8, 1)}
    )
    assert values(
        build_outing_features(pitches, injuries), "game_date", *FEATURES, "injured_soon"
    ) == [
        (date(2024, 5, 1), 3, 0, 0, 30, 0.0, 0, False),
        (date(2024, 5, 8), 2, 3, 3, 7, 2.0, 0, True),
        (date(2024, 7, 30), 1, 0, 0, 30, 0.0, 1, None),
    ]


def test_calibration_flags_game_wide_offsets_but_not_single_pitcher_outliers(spark):
    rng = Random(0)

    def build_pitch(game, pitcher):
        return {
            "game_pk": game,
            "pitcher": pitcher,
            "pitch_type": "FF",
            "release_speed": rng.gauss(88 + pitcher % 9, 1)
            + 2 * (game == 3)
            - 4 * (game == 20 and pitcher == 20),
            "release_spin_rate": rng.gauss(2200, 60) - 200 * (game == 30),
            "pfx_x": rng.gauss(0.5, 0.2),
            "pfx_z": rng.choice([rng.gauss(1, 0.2)] * 50 + [999.9]),
        }

    rows = [
        build_pitch(game, game + slot)
        for game in range(40)
        for slot in range(5)
        for _ in range(25)
    ]
    flagged = compute_calibration_offsets(
        build_table_df(spark, "pitches", *rows)
    ).where("flagged")
    assert values(flagged, "game_pk", "measure", "offset") == [
        (3, "release_speed", pytest.approx(2, abs=0.3)),
        (30, "release_spin_rate", pytest.approx(-200, abs=20)),
    ]


@pytest.mark.parametrize(
    "model, is_sound",
    [
        (queries.hit_probability_model, "hit_probability BETWEEN 0 AND 1"),
        (queries.pitch_type_model, "predicted_type IS NOT NULL"),
        (queries.injury_duration_model, "predicted_days > 0 AND predicted_days < 1e6"),
        (queries.injury_risk_model, "injury_risk BETWEEN 0 AND 1"),
        (queries.tracking_anomaly_model, "abs(score) < 1e9 AND flagged IS NOT NULL"),
    ],
)
def test_model_outputs_are_valid_on_every_dataset(spark, each_dir, model, is_sound):
    assert model(spark, each_dir).where(f"({is_sound}) IS NOT TRUE").isEmpty()


def test_adjusted_rates_satisfy_ridge_normal_equations(spark, each_dir):
    pitches = read_table(spark, each_dir, "pitches")
    outcomes = (
        pitches.where("game_type = 'R'")
        .select("batter", "pitcher", is_hit().alias("hit"))
        .dropna()
        .toPandas()
    )
    mean = outcomes.hit.mean()
    effects = {"batter": {}, "pitcher": {}}
    for row in opponent_adjusted_rates(spark, each_dir).collect():
        effects[row["role"]][row["player_id"]] = row["adjusted_rate"] - mean
    for role, opponent in (("batter", "pitcher"), ("pitcher", "batter")):
        residuals = (
            outcomes.hit - mean - outcomes[opponent].map(effects[opponent])
        ).groupby(outcomes[role])
        assert effects[role] == pytest.approx(
            (residuals.sum() / (residuals.size() + 100)).to_dict(), abs=1e-9
        )
