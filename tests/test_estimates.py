"""Tests that sketch estimates match exact results within their error bounds."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from scorebook.baseball import PITCH_KEY, calendar_year
from scorebook.plans.reports import estimates
from scorebook.sources.dataset import read_table
from tests.support import assert_same_rows, values


@pytest.fixture
def pitches(spark, each_dir):
    return read_table(spark, each_dir, "pitches")


def test_cardinalities_are_within_five_percent(pitches):
    pitches_pdf = pitches.withColumn("year", calendar_year()).toPandas()
    groups = {None: pitches_pdf, **dict(list(pitches_pdf.groupby("year")))}
    actual = values(estimates.estimate_cardinalities(pitches))
    assert [(year, row_count) for year, row_count, *_ in actual] == [
        (year, len(pdf)) for year, pdf in groups.items()
    ]
    for year, _, *estimated in actual:
        column_sets = (["game_pk"], ["batter"], ["pitcher"], list(PITCH_KEY))
        exact = [
            len(groups[year][columns].dropna().drop_duplicates())
            for columns in column_sets
        ]
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_cardinalities_ignore_duplicates_order_and_partitioning(pitches):
    coalesced = pitches.coalesce(1)
    duplicated = pitches.union(pitches).repartition(7)
    assert_same_rows(
        *[
            estimates.estimate_cardinalities(df).drop("row_count")
            for df in (coalesced, duplicated)
        ]
    )


def test_quantile_rank_error_is_within_one_percent(pitches):
    speeds = {}
    for year, pitch_type, speed in pitches.select(
        "game_year", "pitch_type", "release_speed"
    ).collect():
        if speed is not None and math.isfinite(speed):
            speeds.setdefault((year, pitch_type), []).append(speed)
    actual = values(estimates.estimate_speed_quantiles(pitches))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(group_speeds) for group, group_speeds in speeds.items()
    }
    for year, pitch_type, count, *quantiles in actual:
        sorted_speeds = np.sort(speeds[year, pitch_type])
        for q, value in zip((0.05, 0.5, 0.95), quantiles):
            assert (
                value
                in sorted_speeds[
                    max(math.floor((q - 0.01) * count) - 1, 0) : math.ceil(
                        (q + 0.01) * count
                    )
                ]
            )


def test_frequent_batters_meet_frequency_threshold(pitches):
    counts = (
        pitches.select(calendar_year().alias("year"), "batter")
        .dropna()
        .toPandas()
        .value_counts()
    )
    totals = counts.groupby("year").transform("sum")
    actual = {
        (year, batter): stats
        for year, batter, *stats in values(estimates.estimate_frequent_batters(pitches))
    }
    assert (
        set(counts.index[counts >= 0.02 * totals])
        <= set(actual)
        <= set(counts.index[counts >= 0.015 * totals])
    )
    for key, stats in actual.items():
        assert stats == [
            pytest.approx(counts[key], abs=0.005 * totals[key]),
            totals[key],
        ]


def test_finds_frequent_batters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    batter = (
        when(bucket < 333, -1)
        .when(bucket < 353, -2)
        .when(bucket < 367, -3)
        .otherwise(col("id"))
    )
    pitches = spark.range(500_000).select(
        batter.alias("batter"), lit("2024-05-01").cast("date").alias("game_date")
    )
    assert values(estimates.estimate_frequent_batters(pitches)) == [
        (2024, -2, pytest.approx(10_000, abs=2500), 500_000),
        (2024, -1, pytest.approx(166_500, abs=2500), 500_000),
    ]
