"""Reconciliation of the pitch table against independently published control totals."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, date_add, lit, when

from scorebook.baseball import (
    BATTER_METRICS,
    FIRST_AUDITED_SEASON,
    PITCH_KEY,
    is_hit,
    is_in_play,
    is_regular_season,
)
from scorebook.functions.seasons import sample_audit_season, last_auditable_season
from scorebook.operators.checks import failing_rows
from scorebook.operators.reconcile import reconcile_counts, reconcile_metrics
from scorebook.plans.reports.batting import compute_season_counts
from scorebook.plans.reports.pitches import count_by_year
from scorebook.sources import control_pages
from scorebook.storage.scratch import checkpoint
from scorebook.warehouse import Warehouse

log = logging.getLogger(__name__)


def extract_latest_totals(warehouse: Warehouse, total_pages_df: DataFrame) -> DataFrame:
    """Extract the yearly totals from each URL's latest page, reporting any unreadable pages."""
    pages_df = control_pages.parse_total_pages(
        control_pages.get_latest_fetches(total_pages_df)
    )
    return control_pages.explode_year_totals(
        _report_unreadable(warehouse, "unreadable_total_pages", pages_df)
    )


def extract_latest_leaderboards(
    warehouse: Warehouse, leader_pages_df: DataFrame, season: int | None = None
) -> DataFrame:
    """Extract batter entries from each URL's latest page, optionally for one season, reporting unreadable pages."""
    pages_df = control_pages.parse_leader_pages(
        control_pages.get_latest_fetches(leader_pages_df, season)
    )
    return control_pages.explode_leaderboard_entries(
        _report_unreadable(warehouse, "unreadable_leader_pages", pages_df)
    )


def sum_totals(totals_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return totals_df.groupBy(*key_cols).agg(F.sum("pitches").alias("control_count"))


def sum_leaderboards(leaderboard_df: DataFrame) -> DataFrame:
    """Sum the leaderboard entries into one row per season and player."""
    metric_sums = [F.sum(metric).alias(metric) for metric in BATTER_METRICS]
    return leaderboard_df.groupBy("season", "player_id").agg(
        F.min("player_name").alias("player_name"), *metric_sums
    )


def compare_years(
    pitches_df: DataFrame, totals_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Reconcile yearly regular-season pitch counts with published totals. ``how="full"`` fails unmatched years."""
    actual_df = count_by_year(pitches_df).toDF("year", "actual_count")
    return reconcile_counts(
        sum_totals(totals_df, ["year"]), actual_df, ["year"], how
    ).drop("status")


def compare_team_years(pitches_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Reconcile regular-season pitch counts per batting team and year with published totals. Unmatched keys fail."""
    actual_df = count_by_year(pitches_df, "bat_team").toDF(
        "year", "team", "actual_count"
    )
    return reconcile_counts(
        sum_totals(totals_df, ["team", "year"]), actual_df, ["team", "year"], "full"
    )


def compare_batters(
    pitches_df: DataFrame,
    leaderboard_df: DataFrame,
    first_season: int,
    last_season: int | None,
) -> DataFrame:
    """Reconcile each batter's season counts with the leaderboards. The season range may be open-ended."""
    in_range = col("season") >= first_season
    if last_season is not None:
        in_range &= col("season") <= last_season
    control_df = sum_leaderboards(leaderboard_df).filter(in_range)
    actual_df = (
        compute_season_counts(pitches_df)
        .withColumnRenamed("game_year", "season")
        .filter(in_range)
    )
    return reconcile_metrics(
        control_df, actual_df, ["season", "player_id"], BATTER_METRICS
    )


def find_batter_mismatches(
    pitches_df: DataFrame, leaderboard_df: DataFrame, season: int
) -> DataFrame:
    """Return the batters whose counts for ``season`` don't match the leaderboards."""
    return failing_rows(
        compare_batters(pitches_df, leaderboard_df, season, season)
    ).drop("season")


def diagnose_batter_mismatches(
    pitches_df: DataFrame, leaderboard_df: DataFrame, season: int
) -> DataFrame:
    """Return each batter mismatch with its likely cause and the differences left after deduplicating pitches."""
    # Null out the key of pitches that count toward neither metric, so they aggregate to one row per batter.
    masked_key_cols = [
        when(is_in_play() | is_hit(), col(name)).alias(name) for name in PITCH_KEY
    ]
    actual_df = (
        pitches_df.filter(is_regular_season() & (col("game_year") == season))
        .groupBy(col("batter").alias("player_id"), *masked_key_cols)
        .agg(
            *[
                count_if(predicate()).alias(metric)
                for metric, predicate in BATTER_METRICS.items()
            ]
        )
        .groupBy("player_id")
        .agg(
            *[F.sum(metric).alias(metric) for metric in BATTER_METRICS],
            count_if(col("b_hit_into_play") > 0).alias("in_play_keys"),
            count_if(col("hit") > 0).alias("hit_keys"),
        )
    )
    control_df = sum_leaderboards(leaderboard_df).filter(col("season") == season)
    in_play_gap = coalesce("in_play_keys", lit(0)) - col("b_hit_into_play_control")
    hit_gap = coalesce("hit_keys", lit(0)) - col("hit_control")
    cause = (
        when(col("season").isNull(), "not_published")
        .when(col("hit_keys").isNull(), "not_loaded")
        .when((in_play_gap == 0) & (hit_gap == 0), "duplicates")
        .otherwise("other")
    )
    return failing_rows(
        reconcile_metrics(control_df, actual_df, ["player_id"], BATTER_METRICS)
    ).select(
        "player_id",
        "diff",
        in_play_gap.alias("in_play_gap"),
        hit_gap.alias("hit_gap"),
        cause.alias("cause"),
    )


def run_spot_checks(
    pitches_df: DataFrame, leaderboard_df: DataFrame, seed: int = 0
) -> DataFrame:
    """Return the sampled season and its audit result for the run following each game day."""
    run_date = col("run_date")
    sampled_seasons_df = (
        pitches_df.select(date_add("game_date", 1).alias("run_date"))
        .distinct()
        .withColumn("last_season", last_auditable_season(run_date))
        .filter(col("last_season") >= FIRST_AUDITED_SEASON)
        .withColumn("season", sample_audit_season(run_date, FIRST_AUDITED_SEASON, seed))
    )
    mismatches_df = failing_rows(
        compare_batters(pitches_df, leaderboard_df, FIRST_AUDITED_SEASON, None)
    )
    return (
        sampled_seasons_df.join(
            mismatches_df.groupBy("season").agg(count("*").alias("failing_players")),
            "season",
            "left",
        )
        .fillna(0, subset=["failing_players"])
        .select(
            "run_date",
            "last_season",
            "season",
            "failing_players",
            (col("failing_players") == 0).alias("passed"),
        )
    )


def _report_unreadable(
    warehouse: Warehouse, report_name: str, parsed_pages_df: DataFrame
) -> DataFrame:
    """Write a report of unreadable pages and warn if any exist. Return all pages, checkpointed to avoid reparsing."""
    parsed_pages_df = checkpoint(parsed_pages_df)
    report_table = warehouse.report(report_name)
    report_table.overwrite(
        parsed_pages_df.filter(~control_pages.is_readable()).drop("content")
    )
    if report_table.has_files():
        log.warning(
            "Some latest pages can't be read, so their counts are missing: see %s",
            report_table.path,
        )
    return parsed_pages_df
