"""Audit queries over a data directory. Detail reports are written to a new scratch warehouse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from scorebook.baseball import (
    FIRST_AUDITED_SEASON,
    INJURY_KEY,
    PITCH_KEY,
    TABLE_KEYS,
    calendar_year,
)
from scorebook.operators.checks import verdicts_by_table
from scorebook.operators.keys import conflicting_columns, count_duplicate_keys
from scorebook.operators.profile import profile_columns
from scorebook.plans.audits import controls, feed, gate, integrity, pages
from scorebook.plans.defaults import CURRENT_SEASON, LAST_FULL_SEASON
from scorebook.plans.loading.days import find_unloaded_days
from scorebook.sources.control_pages import (
    get_latest_fetches,
    explode_leaderboard_metrics,
    parse_leader_pages,
    parse_total_pages,
)
from scorebook.sources.dataset import read_for_parsing, read_table, read_all_columns
from scorebook.warehouse import Warehouse


def quality_gate(
    spark: SparkSession, data_dir: str, season: int = LAST_FULL_SEASON
) -> DataFrame:
    """Run the duplicate key, yearly count and batter count checks.

    Returns one row per check, passed or failed, plus a summary. Each check's detail rows are written to a report.
    """
    return gate.run_quality_gate(
        Warehouse.scratch(spark), *_read_gate_tables(spark, data_dir), season
    )


def run_registered_checks(
    spark: SparkSession, data_dir: str, season: int = LAST_FULL_SEASON
) -> DataFrame:
    """Run the quality gate with key checks on two raw tables and custom checks for unloaded days and missing seasons.

    Returns one row per check and table, plus a summary. Use this as an example of registering custom checks.
    """

    def check_days_loaded(tables: Mapping[str, DataFrame]) -> DataFrame:
        return find_unloaded_days(
            tables["pitches"], tables["pitch_feed"], tables["pitch_files"]
        )

    def check_seasons_present(tables: Mapping[str, DataFrame]) -> DataFrame:
        return integrity.find_missing_seasons(tables["injuries"], CURRENT_SEASON)

    registry = gate.AuditRegistry(
        tables={
            name: read_table(spark, data_dir, name)
            for name in ("pitch_feed", "pitch_files", "injury_payloads")
        },
        keys={
            "pitch_feed": (*PITCH_KEY, "landed_at"),
            "injury_payloads": ("season", "loaddate", "team"),
        },
        checks=[
            gate.CustomCheck("days_loaded", "pitches", check_days_loaded),
            gate.CustomCheck("seasons_present", "injuries", check_seasons_present),
        ],
    )
    return gate.run_quality_gate(
        Warehouse.scratch(spark),
        *_read_gate_tables(spark, data_dir),
        season,
        registry,
        verdicts_by_table
    )


def duplicate_audit(
    spark: SparkSession, data_dir: str, keys: Mapping[str, Sequence[str]] = TABLE_KEYS
) -> DataFrame:
    """Count the duplicate keys in each table.

    Returns one row per entry in ``keys``, which may name any table in the data directory.
    """
    return count_duplicate_keys(
        {name: read_all_columns(spark, data_dir, name) for name in keys}, keys
    )


def duplicate_pitch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate pitch keys with their total and distinct row counts.

    Exact duplicates can be dropped; conflicting rows must be resolved against the source.
    """
    return integrity.find_duplicate_pitches(read_table(spark, data_dir, "pitches"))


def duplicate_injury_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate injury keys and the columns in which their rows conflict.

    Key comparison is null-safe, so injuries without a date can also be duplicates.
    """
    return conflicting_columns(read_table(spark, data_dir, "injuries"), INJURY_KEY)


def day_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each day's duplicates as a double load, resent games or isolated rows.

    The first two require a reload; the last requires a repair.
    """
    return integrity.classify_duplicates_by_day(read_table(spark, data_dir, "pitches"))


def unfinished_plate_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plate appearances that have pitches but no result.

    Their final pitch is missing, and it may have been a hit that the leaderboards count.
    """
    return integrity.find_incomplete_appearances(read_table(spark, data_dir, "pitches"))


def ball_strike_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pitches whose ball-strike count is out of range or inconsistent with the previous pitch.

    Returns one row per invalid pitch, with the expected count.
    """
    return integrity.find_invalid_ball_strike_counts(
        read_table(spark, data_dir, "pitches")
    )


def injury_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count injury rows with incomplete keys, untrimmed text or implausible dates.

    Returns one row per season and rule. These rows distort injury spells and durations without failing any key audit.
    """
    return integrity.count_injury_rule_violations(
        read_table(spark, data_dir, "injuries")
    )


def pitch_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in plate appearance and pitch sequence numbers.

    Yearly totals only show that rows are missing; this identifies which ones.
    """
    return integrity.find_pitch_sequence_gaps(read_table(spark, data_dir, "pitches"))


def pitch_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid pitch rows that aggregations would omit or assign to the wrong group.

    Returns one row per day and rule, such as a season that does not match the date.
    """
    return integrity.count_pitch_rule_violations(read_table(spark, data_dir, "pitches"))


def pitch_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null and distinct counts of each pitch column by year.

    A sharp year-over-year change suggests a tracking outage or an upstream change.
    """
    return profile_columns(
        read_table(spark, data_dir, "pitches").withColumn("year", calendar_year()),
        ["year"],
    )


def extract_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pitch totals per team and year from the publisher's latest pages.

    Returns one row per line of totals. Unparseable pages are logged and written to a report.
    """
    return controls.extract_latest_totals(
        Warehouse.scratch(spark), read_table(spark, data_dir, "total_pages")
    )


def extract_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract batter counts from the publisher's latest leaderboard pages.

    Returns one row per entry. Unparseable pages are logged and written to a report.
    """
    return controls.extract_latest_leaderboards(
        Warehouse.scratch(spark), read_table(spark, data_dir, "leader_pages")
    )


def leaderboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metrics from the latest leaderboards in long format.

    There is one row per entry and field, so new metrics from the publisher require no code change.
    """
    return explode_leaderboard_metrics(
        parse_leader_pages(
            get_latest_fetches(read_table(spark, data_dir, "leader_pages"))
        )
    )


def leaderboard_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batter counts that the publisher revised.

    Returns one row per page and player that differs from the previous fetch. A revision can explain a sudden mismatch.
    """
    return pages.find_revised_counts(read_for_parsing(spark, data_dir, "leader_pages"))


def control_page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the parse failure count and current status of each publisher URL.

    An unparseable page yields no control totals, which is indistinguishable from missing counts.
    """
    totals_health = pages.summarize_page_health(
        parse_total_pages(read_for_parsing(spark, data_dir, "total_pages")),
        "total_pages",
    )
    leaders_health = pages.summarize_page_health(
        parse_leader_pages(read_for_parsing(spark, data_dir, "leader_pages")),
        "leader_pages",
    )
    return totals_health.unionByName(leaders_health)


def reconcile_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored and published regular-season pitch counts by year.

    Returns one row per year present on both sides, in ascending order. A difference means missing or duplicate rows.
    """
    totals = extract_year_totals(spark, data_dir)
    return controls.compare_years(
        read_table(spark, data_dir, "pitches"), totals
    ).orderBy("year")


def reconcile_team_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored and published regular-season pitch counts by batting team and year.

    Helps locate a yearly mismatch. Unlike in the yearly audit, rows present on only one side fail.
    """
    return controls.compare_team_years(
        read_table(spark, data_dir, "pitches"), extract_year_totals(spark, data_dir)
    )


def reconcile_batter_counts(
    spark: SparkSession, data_dir: str, season: int = LAST_FULL_SEASON
) -> DataFrame:
    """Find batters whose balls in play or hits for a season differ from the leaderboards.

    Returns one row per mismatched batter, with stored and published counts. Counts for a missing side default to zero.
    """
    return controls.find_batter_mismatches(
        *_read_batter_audit_inputs(spark, data_dir, season), season
    ).drop("passed")


def reconcile_all_seasons(
    spark: SparkSession, data_dir: str, last_season: int = CURRENT_SEASON
) -> DataFrame:
    """Reconcile stored and published counts for all batters in all audited seasons.

    This is the full comparison that the daily spot check samples from, including matching rows.
    """
    comparison = controls.compare_batters(
        *_read_batter_audit_inputs(spark, data_dir), FIRST_AUDITED_SEASON, last_season
    )
    return comparison.drop("player_name")


def batter_mismatch_causes(
    spark: SparkSession, data_dir: str, season: int = LAST_FULL_SEASON
) -> DataFrame:
    """Diagnose the likely cause of each batter mismatch in a season.

    If the counts match after deduplication, duplicates are the cause and a repair will help.
    """
    return controls.diagnose_batter_mismatches(
        *_read_batter_audit_inputs(spark, data_dir, season), season
    )


def random_season_audit(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the season sampled for each daily run's batter audit, with its audit result.

    Sampling depends only on the run date and seed, so a rerun audits the same season.
    """
    return controls.run_spot_checks(*_read_batter_audit_inputs(spark, data_dir), seed)


def reconcile_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed updates that have not been applied to the pitch table.

    Returns one row per missing or changed key, with the affected columns. Use it to preview a feed merge.
    """
    return feed.find_unapplied_updates(
        read_table(spark, data_dir, "pitches"),
        read_table(spark, data_dir, "pitch_feed"),
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay in days between a game and the first arrival of its pitches.

    Returns one row per game date and delay. The daily load misses rows that take more than a day to arrive.
    """
    return feed.compute_landing_delays(read_table(spark, data_dir, "pitch_feed"))


def _read_gate_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("pitches", "injuries", "total_pages", "leader_pages")
    ]


def _read_batter_audit_inputs(
    spark: SparkSession, data_dir: str, season: int | None = None
) -> tuple[DataFrame, DataFrame]:
    pitches, leader_pages = (
        read_table(spark, data_dir, name) for name in ("pitches", "leader_pages")
    )
    return pitches, controls.extract_latest_leaderboards(
        Warehouse.scratch(spark), leader_pages, season
    )
