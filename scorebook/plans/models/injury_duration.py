"""Predict injury duration as the median duration multiplied by factors for injury type and player position."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    exp,
    lit,
    log,
    lower,
    trim,
    when,
)

from scorebook.functions.columns import median_of_logs
from scorebook.operators.joins import broadcast_if_small
from scorebook.storage.scratch import checkpoint

_CASE_COLUMNS = ("playerid", "season", "date", "injurysurgery", "pos", "returndate")
# Factors in fitting order, each with the pseudocount that shrinks it towards 1.
_PRIOR_CASES = {"kind": 0.5, "position": 10.0}
# Fallback when there is no training data: the minimum stay on the injured list.
_DEFAULT_DAYS = 10


def predict_days_out(injuries: DataFrame, first_season: int) -> DataFrame:
    """Train on resolved injuries before ``first_season`` and return ``predicted_days`` from that season onward.

    The factors are log-scale medians, so they are robust to placeholder dates that are decades off.
    """
    duration_days = datediff("returndate", "date").cast("bigint")
    cases = checkpoint(
        injuries.filter(col("date").isNotNull()).select(*_CASE_COLUMNS).distinct()
    ).withColumns(
        {
            "days_out": when(duration_days > 0, duration_days),
            "kind": _normalize_category("injurysurgery"),
            "position": _normalize_category("pos"),
        }
    )
    is_training = (col("season") < first_season) & col("days_out").isNotNull()
    median_log_days = (
        cases.filter(is_training).agg(median_of_logs(log("days_out"))).first()[0]
    )
    cases = cases.withColumn(
        "log_days",
        lit(math.log(_DEFAULT_DAYS) if median_log_days is None else median_log_days),
    )
    for factor, prior_cases in _PRIOR_CASES.items():
        median_residual = median_of_logs(log("days_out") - col("log_days"))
        shrinkage_weight = count("*") / (count("*") + prior_cases)
        effects = (
            cases.filter(is_training)
            .groupBy(factor)
            .agg((median_residual * shrinkage_weight).alias("effect"))
        )
        cases = (
            cases.join(broadcast_if_small(effects), factor, "left")
            .withColumn("log_days", col("log_days") + coalesce("effect", lit(0.0)))
            .drop("effect")
        )
    predictions = cases.filter(col("season") >= first_season)
    return predictions.select(
        *_CASE_COLUMNS, "days_out", exp("log_days").alias("predicted_days")
    )


def _normalize_category(name: str) -> Column:
    return coalesce(lower(trim(name)), lit(""))
