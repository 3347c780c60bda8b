"""Estimate the probability that a pitcher is injured soon after an outing, using logistic regression."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    exp,
    least,
    lit,
    unix_date,
    when,
    year,
)

from scorebook.baseball import FIRST_INJURY_SEASON, PITCH_KEY
from scorebook.plans.models.tracking import PLAUSIBLE_RANGES
from scorebook.storage.scratch import checkpoint

HORIZON_DAYS = 21
FEATURES = (
    "pitch_count",
    "pitches_7d",
    "pitches_28d",
    "rest_days",
    "speed_loss",
    "injuries_365d",
)
_FASTBALLS = ("FF", "SI")
# Cap on rest days, also used as the default for a pitcher's first outing.
_FULL_REST_DAYS = 30
_REGULARISATION = 0.01


def score_outings(pitches: DataFrame, injuries: DataFrame, cutoff: date) -> DataFrame:
    """Train on outings whose label was known before ``cutoff`` and predict ``injury_risk`` from that date onward.

    The risk is null if there is no training data.
    """
    outings = checkpoint(build_outing_features(pitches, injuries))
    training = outings.filter(
        col("injured_soon").isNotNull() & (date_add("game_date", HORIZON_DAYS) < cutoff)
    )
    return outings.filter(col("game_date") >= cutoff).withColumn(
        "injury_risk", _fit_risk_model(training)
    )


def build_outing_features(pitches: DataFrame, injuries: DataFrame) -> DataFrame:
    """Build one row per pitcher and day pitched, with the label and ``FEATURES`` as of the end of that day.

    The ``injured_soon`` label is null where the injury reports don't cover the full prediction horizon.
    """
    last_report_date = injuries.agg(
        coalesce(F.max("loaddate").cast("date"), F.max("date"))
    ).first()[0]
    horizon_end = date_add("game_date", HORIZON_DAYS)
    is_covered = (year("game_date") >= FIRST_INJURY_SEASON) & (
        horizon_end <= last_report_date
    )
    pitcher_window = Window.partitionBy("pitcher").orderBy("day")
    history_window = pitcher_window.rangeBetween(Window.unboundedPreceding, -1)
    last_outing = F.max(when(col("pitch_count") > 0, col("day"))).over(history_window)

    def rolling_sum(name: str, start: int, end: int) -> Column:
        return coalesce(
            F.sum(name).over(pitcher_window.rangeBetween(start, end)), lit(0)
        )

    return (
        _aggregate_pitcher_days(pitches, injuries)
        .select(
            "pitcher",
            "game_date",
            "pitch_count",
            rolling_sum("pitch_count", -7, -1).alias("pitches_7d"),
            rolling_sum("pitch_count", -28, -1).alias("pitches_28d"),
            least(col("day") - last_outing, lit(_FULL_REST_DAYS))
            .cast("bigint")
            .alias("rest_days"),
            coalesce(avg("speed").over(history_window) - col("speed"), lit(0.0)).alias(
                "speed_loss"
            ),
            rolling_sum("injured", -365, 0).alias("injuries_365d"),
            when(is_covered, rolling_sum("injured", 1, HORIZON_DAYS) > 0).alias(
                "injured_soon"
            ),
        )
        .filter(col("pitch_count") > 0)
    )


def _aggregate_pitcher_days(pitches: DataFrame, injuries: DataFrame) -> DataFrame:
    """Aggregate pitches and injuries to one row per player and day, which bounds the window partition size."""
    speed = col("release_speed")
    is_fastball = col("pitch_type").isin(*_FASTBALLS) & speed.between(
        *PLAUSIBLE_RANGES["release_speed"]
    )
    unique_pitches = pitches.groupBy("pitcher", "game_date", *PITCH_KEY).agg(
        F.max(when(is_fastball, speed)).alias("speed")
    )
    injury_events = injuries.selectExpr(
        "playerid AS pitcher", "date AS game_date", "1 AS injured"
    )
    return (
        unique_pitches.withColumn("injured", lit(0))
        .unionByName(injury_events, allowMissingColumns=True)
        .dropna(subset=["pitcher", "game_date"])
        .groupBy("pitcher", "game_date")
        .agg(
            unix_date("game_date").alias("day"),
            count_if(col("injured") == 0).alias("pitch_count"),
            avg("speed").alias("speed"),
            F.max("injured").alias("injured"),
        )
    )


def _fit_risk_model(training: DataFrame) -> Column:
    """Fit the model and return it as a column expression, so scoring needs no feature vectors."""
    labelled = training.withColumn("label", col("injured_soon").cast("double"))
    positive_rate = labelled.agg(avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return lit(positive_rate).cast("double")
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(regParam=_REGULARISATION).fit(assembled)
    log_odds = sum(
        (
            float(weight) * col(name)
            for weight, name in zip(model.coefficients, FEATURES)
        ),
        model.intercept,
    )
    return 1 / (1 + exp(-log_odds))
