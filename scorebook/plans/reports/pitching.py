"""Pitcher arsenal statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from scorebook.baseball import is_regular_season
from scorebook.functions.columns import is_finite
from scorebook.operators.profile import aggregate_with_median


def summarize_arsenal(pitches: DataFrame) -> DataFrame:
    """Compute usage, median speed and mean spin rate per pitcher, regular season and pitch type."""
    group_cols = ["pitcher", "game_year", "pitch_type"]
    spin = col("release_spin_rate")
    agg_exprs = [
        count("*").alias("pitch_count"),
        avg(when(is_finite(spin), spin)).alias("mean_spin"),
    ]
    usage_share = col("pitch_count") / F.sum("pitch_count").over(
        Window.partitionBy("pitcher", "game_year")
    )
    return aggregate_with_median(
        pitches.filter(is_regular_season()), group_cols, "release_speed", *agg_exprs
    ).select(
        *group_cols,
        "pitch_count",
        usage_share.alias("usage_share"),
        col("median").alias("median_speed"),
        "mean_spin"
    )
